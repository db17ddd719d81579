"""Cardinality estimation and hot key detection for gate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    xxhash64,
)

from wiredesk.functions import keys

# A sketch of 2**14 registers takes 16 KB at most and has a standard error of 0.8%.
SKETCH_PRECISION = 14

_DAILY_KEY_COLUMNS = ("key_space", "seen_date")


def build_daily_sketches(sightings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the gate keys per key space and day."""
    return sightings.groupBy(
        keys.key_space("gate_key").alias("key_space"),
        to_date("seen_at").alias("seen_date"),
    ).agg(hll_sketch_agg(xxhash64("gate_key"), SKETCH_PRECISION).alias("sketch"))


def estimate_active_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keys from saved ``build_daily_sketches`` output.

    A day may have multiple sketches, such as an extra one for late-arriving data.
    """
    daily = sketches.groupBy(*_DAILY_KEY_COLUMNS).agg(
        hll_union_agg("sketch").alias("sketch")
    )
    running = hll_union_agg("sketch").over(
        Window.partitionBy("key_space").orderBy("seen_date")
    )
    return daily.select(
        *_DAILY_KEY_COLUMNS,
        hll_sketch_estimate("sketch").alias("daily_keys"),
        hll_sketch_estimate(running).alias("keys_so_far"),
    )


def find_hot_keys(sightings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts for gate keys that account for more than ``min_share`` of all rows.

    A frequent-items summary yields at most ``2 / min_share`` candidates with no false negatives.
    Only the candidates are counted, so the long tail of keys is never shuffled.
    """
    total = sightings.count()
    summary = sightings.stat.freqItems(["gate_key"], min_share / 2)
    candidates = summary.select(explode("gate_key_freqItems").alias("gate_key"))
    return (
        sightings.join(broadcast(candidates), "gate_key", "left_semi")
        .groupBy("gate_key")
        .agg(count("*").alias("est_rows"), lit(total).cast("long").alias("total_rows"))
        .where(col("est_rows") > min_share * total)
    )
