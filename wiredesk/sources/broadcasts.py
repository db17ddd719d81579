"""Prevent broadcast joins on tables whose size Spark underestimates.

Spark estimates a join input from its Parquet file size, scaled by estimated column widths, and
ignores the rows added by ``explode``. Keys compress so well that a table under the broadcast
threshold can need a hundred times as much memory, on the driver and on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import SparkSession

# Files up to this size are safe to broadcast regardless of compression ratio.
MAX_ESTIMATED_BROADCAST_BYTES = 512 * 1024

_STATIC_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@dataclass
class _SavedSettings:
    """A session's original settings, restored when its last active context exits."""

    limit: int
    settings: dict[str, str | None]
    open_blocks: int = 0


_saved_settings: dict[SparkSession, _SavedSettings] = {}
_lock = RLock()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the original threshold in bytes, even if a thread is in ``adaptive_broadcasts``."""
    with _lock:
        if spark in _saved_settings:
            return _saved_settings[spark].limit
        return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def adaptive_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the broadcast threshold to the runtime sizes measured by AQE.

    The threshold for static estimates is capped at ``MAX_ESTIMATED_BROADCAST_BYTES``. Contexts may
    overlap, including across threads.
    """
    with _lock:
        if spark not in _saved_settings:
            threshold = get_broadcast_threshold(spark)
            original = {
                name: spark.conf.get(name, None)
                for name in (_STATIC_THRESHOLD_SETTING, _ADAPTIVE_THRESHOLD_SETTING)
            }
            spark.conf.set(
                _ADAPTIVE_THRESHOLD_SETTING,
                original[_ADAPTIVE_THRESHOLD_SETTING] or str(threshold),
            )
            spark.conf.set(
                _STATIC_THRESHOLD_SETTING,
                str(min(threshold, MAX_ESTIMATED_BROADCAST_BYTES)),
            )
            _saved_settings[spark] = _SavedSettings(threshold, original)
        saved = _saved_settings[spark]
        saved.open_blocks += 1
    try:
        yield
    finally:
        with _lock:
            saved.open_blocks -= 1
            if not saved.open_blocks:
                for name, value in _saved_settings.pop(spark).settings.items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)
