"""Streaming ingestion of raw XML files that a downloader writes to a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions import keys
from wiredesk.plans import tables
from wiredesk.plans.delivery import FeedDelivery
from wiredesk.plans.downloads import DownloadIngest, ingest_downloads
from wiredesk.sources.landing import LandingZone
from wiredesk.sources.raw_files import (
    MAX_WHOLE_FILE_BYTES,
    list_empty_files,
    list_downloads,
    load_download_bodies,
    read_nonempty_downloads,
)
from wiredesk.sources.scratch import materialize, scratch_scope
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables
from wiredesk.streaming.runner import Pace, paced_reader, start, start_looking


def start_download_ingest(
    inputs: InputTables,
    landing_dir: str,
    store: TableStore,
    trigger_config: Pace = Pace(),
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Ingest each new file once and append the items of changed feeds to the item table.

    Args:
        max_whole_file_bytes: larger files are split across multiple tasks, with the same result.
    """
    filter_unprocessed = partial(tables.DOWNLOADED_POLLS.untaken, store)
    ingest = partial(ingest_downloads, inputs, store)
    return _start_listing_stream(
        landing_dir,
        store,
        filter_unprocessed,
        ingest,
        trigger_config,
        max_whole_file_bytes,
    )


def start_download_delivery(
    job: FeedDelivery,
    landing_dir: str,
    trigger_config: Pace = Pace(),
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Run the full delivery job on incoming files of any size, processing each file once.

    Produces the same outbox as reading the same polls from a table. Reference table errors are
    reported in the first batch. See ``start_download_ingest`` for ``max_whole_file_bytes``.
    """
    download_job = replace(job, ingest_type=DownloadIngest)

    def filter_unprocessed(listing_df: DataFrame) -> DataFrame | None:
        matching_df = listing_df.where(keys.matches_glob("pub_key", job.pattern))
        return tables.DELIVERED_POLLS.untaken(job.store, matching_df)

    def deliver(files_df: DataFrame) -> None:
        download_job.run(
            materialize(files_df), check_registries=job.store.last_batch == 0
        )

    return _start_listing_stream(
        landing_dir,
        job.store,
        filter_unprocessed,
        deliver,
        trigger_config,
        max_whole_file_bytes,
    )


def _start_listing_stream(
    landing_dir: str,
    store: TableStore,
    filter_unprocessed: Callable[[DataFrame], DataFrame | None],
    process_files: Callable[[DataFrame], None],
    trigger_config: Pace,
    max_whole_file_bytes: int,
) -> StreamingQuery:
    """Start a stream whose tasks list the directory and read unprocessed files on each trigger."""
    landing_zone = LandingZone.at(store.spark, landing_dir)
    if landing_zone is None:
        return _start_file_source_stream(
            landing_dir, store, process_files, trigger_config, max_whole_file_bytes
        )

    def poll_directory() -> None:
        listing_df = list_downloads(store.spark, landing_zone)
        while (
            new_df := filter_unprocessed(listing_df)
        ) is not None and not new_df.isEmpty():
            batch_df = (
                new_df.orderBy("poll_id").limit(trigger_config.max_files)
                if trigger_config.max_files
                else new_df
            )
            with scratch_scope(store.spark):
                process_files(
                    load_download_bodies(landing_zone, batch_df, max_whole_file_bytes)
                )
            if trigger_config.interval or not trigger_config.max_files:
                return

    return start_looking(store, poll_directory, trigger_config)


def _start_file_source_stream(
    landing_dir: str,
    store: TableStore,
    process_files: Callable[[DataFrame], None],
    trigger_config: Pace,
    max_whole_file_bytes: int,
) -> StreamingQuery:
    """Start a stream using Spark's file source.

    Empty files trigger a batch but produce no rows, so each batch lists them separately.
    """

    def process_batch(batch_df: DataFrame) -> None:
        process_files(
            batch_df.unionByName(
                list_empty_files(store.spark, landing_dir), allowMissingColumns=True
            )
        )

    downloads_df = read_nonempty_downloads(
        paced_reader(store.spark, trigger_config), landing_dir, max_whole_file_bytes
    )
    return start(downloads_df, store, process_batch, trigger_config)
