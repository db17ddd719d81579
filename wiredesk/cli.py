"""Command-line interface. See ``python -m wiredesk --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wiredesk.mappings import BUILT_IN, FeedTypes
from wiredesk.mappings.stylesheets import load_stylesheets, stylesheet_types
from wiredesk.operators.backoff import Backoff
from wiredesk.plans import feedback, tables
from wiredesk.plans.backfill import run_backfill
from wiredesk.plans.delivery import FeedDelivery
from wiredesk.plans.downloads import DownloadIngest
from wiredesk.plans.ingest import Ingest, run_story_ingest
from wiredesk.plans.recording import record_replies
from wiredesk.plans.repair import repair_deliveries
from wiredesk.plans.retry import RetryLoop
from wiredesk.plans.schedule import schedule_retries
from wiredesk.queries import (
    delivery,
    feeds,
    gates,
    models,
    replies,
    reports,
    state,
    stories,
    text,
)
from wiredesk.session import build_session
from wiredesk.sources.raw_files import MAX_WHOLE_FILE_BYTES, read_all_downloads
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables, split_by_id_range
from wiredesk.streaming.downloads import start_download_delivery, start_download_ingest
from wiredesk.streaming.gates import start_feed_delivery
from wiredesk.streaming.live import start_live_delivery
from wiredesk.streaming.runner import Pace

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feeds,
        stories,
        text,
        gates,
        state,
        delivery,
        replies,
        reports,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:24}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan delivery requests for polls that arrived since the last run."""
    polls_df, ingest_type = _resolve_poll_source(spark, args)
    replace(_build_delivery_job(spark, args), ingest_type=ingest_type).run(polls_df)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan delivery requests from a stream of polls."""
    job = _build_delivery_job(spark, args)
    if args.raw:
        start_download_delivery(
            job, args.landing, _build_pace(args), args.whole_bytes
        ).awaitTermination()
    else:
        start_feed_delivery(job, args.landing, _build_pace(args)).awaitTermination()


def _loop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Emit requests unblocked by the available polls and responses, and retry rejected posts."""
    loop = _build_retry_loop(spark, args)
    loop.run(
        split_by_id_range(loop.inputs.feed_polls, "poll_id", args.cycles),
        loop.inputs.site_answers,
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the delivery and retry loop on streams of polls and site responses."""
    loop = _build_retry_loop(spark, args)
    start_live_delivery(
        loop, args.landing, args.answers, _build_pace(args)
    ).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw XML files of any size and append the items of changed feeds."""
    inputs, store = _open_inputs_and_store(spark, args)
    query = start_download_ingest(
        inputs, args.landing, store, _build_pace(args), args.whole_bytes
    )
    query.awaitTermination()


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Schedule due retries for rejected requests in the log, skipping sites that are down."""
    schedule_retries(
        *_open_inputs_and_store(spark, args), _build_backoff(args), args.now
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new and changed stories from polls that arrived since the last run."""
    polls_df, ingest_type = _resolve_poll_source(spark, args)
    run_story_ingest(
        *_open_inputs_and_store(spark, args),
        polls_df,
        _load_feed_types(args),
        ingest_type=ingest_type,
    )


def _merge_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a journal of field writes into the state."""
    inputs, store = _open_inputs_and_store(spark, args)
    tables.merge_journal(store, inputs.state_writes)


def _record(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record requests the sites accepted, plan follow-up requests and log rejections."""
    record_replies(*_open_inputs_and_store(spark, args), args.until)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log new failures and requeue them, along with rejected posts, for the next poll."""
    inputs, store = _open_inputs_and_store(spark, args)
    feedback.recover_failures(inputs.failures, store)
    feedback.requeue_failed(inputs, store)
    feedback.requeue_refused(inputs, store)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan posts that sites missed because the same content arrived from another feed first."""
    run_backfill(*_open_inputs_and_store(spark, args))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild missing or incorrect delivery records from posts fetched from the sites."""
    repair_deliveries(*_open_inputs_and_store(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    result = QUERIES[args.name](spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _build_delivery_job(spark: SparkSession, args: argparse.Namespace) -> FeedDelivery:
    options = {"repost": args.repost, "in_send_order": args.send_order}
    return FeedDelivery(
        *_open_inputs_and_store(spark, args),
        args.pattern,
        _load_feed_types(args),
        **options,
    )


def _build_retry_loop(spark: SparkSession, args: argparse.Namespace) -> RetryLoop:
    return RetryLoop(
        *_open_inputs_and_store(spark, args),
        backoff=_build_backoff(args) if args.repeat else None,
        pattern=args.pattern,
        feed_types=_load_feed_types(args),
    )


def _build_backoff(args: argparse.Namespace) -> Backoff:
    return Backoff(args.first_wait, args.longest_wait, args.pause_after)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_pace(args: argparse.Namespace) -> Pace:
    return Pace(args.every, args.max_files)


def _load_feed_types(args: argparse.Namespace) -> FeedTypes:
    custom_types = (
        stylesheet_types(load_stylesheets(args.stylesheets)) if args.stylesheets else {}
    )
    return {**BUILT_IN, **custom_types}


def _open_inputs_and_store(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[InputTables, TableStore]:
    return InputTables(spark, args.input), TableStore(spark, args.output, args.state)


def _resolve_poll_source(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, type[Ingest]]:
    if args.poll_files:
        return (
            read_all_downloads(spark, args.poll_files, args.whole_bytes),
            DownloadIngest,
        )
    return InputTables(spark, args.input).feed_polls, Ingest


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wiredesk")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless run by spark-submit"
        )
        return subparser

    def add_job_command(
        name: str, handler: Callable[..., None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--output", required=True, help="folder of the result tables"
        )
        subparser.add_argument(
            "--state", help="folder of the saved state (default: the output)"
        )
        return subparser

    deliver = add_job_command("deliver", _deliver)
    stream = add_job_command("stream", _stream)
    ingest = add_job_command("ingest", _ingest)
    watch = add_job_command("watch", _watch)
    for subparser in (deliver, stream):
        subparser.add_argument(
            "--pattern", default="publishers:*", help="glob over publisher keys"
        )
        subparser.add_argument(
            "--repost", action="store_true", help="update posts that changed"
        )
        subparser.add_argument(
            "--send-order", action="store_true", help="number each story's steps"
        )
    for subparser in (deliver, ingest):
        subparser.add_argument(
            "--poll-files", help="read polls from raw XML files in this folder"
        )
    stream.add_argument(
        "--raw", action="store_true", help="polls land as raw XML files"
    )
    for subparser in (deliver, stream, ingest, watch):
        subparser.add_argument(
            "--whole-bytes", type=int, help="larger raw files are read in parts"
        )
        subparser.set_defaults(whole_bytes=MAX_WHOLE_FILE_BYTES)

    loop = add_job_command("loop", _loop)
    serve = add_job_command("serve", _serve)
    retry = add_job_command("retry", _retry)
    for subparser in (deliver, stream, ingest, loop, serve):
        subparser.add_argument(
            "--stylesheets", help="local folder of XSLT for further feed types"
        )
    for subparser in (stream, serve, watch):
        subparser.add_argument(
            "--landing", required=True, help="folder in which polls land"
        )
        subparser.add_argument(
            "--every", help='keep running and look this often: "30 seconds"'
        )
        subparser.add_argument("--max-files", type=int, help="most files in one batch")
    for subparser in (loop, serve):
        subparser.add_argument(
            "--pattern", default="*", help="glob over publisher keys"
        )
        subparser.add_argument(
            "--repeat", action="store_true", help="repeat refusals when due"
        )
    for subparser in (loop, serve, retry):
        subparser.add_argument(
            "--first-wait", type=_parse_minutes, help="minutes after a first refusal"
        )
        subparser.add_argument(
            "--longest-wait", type=_parse_minutes, help="minutes up to which it doubles"
        )
        subparser.add_argument(
            "--pause-after", type=int, help="refusals in a row that pause a site"
        )
        subparser.set_defaults(**vars(Backoff()))
    loop.add_argument(
        "--cycles", type=int, default=1, help="batches in which to take the polls"
    )
    serve.add_argument(
        "--answers", required=True, help="folder in which the sites' answers land"
    )
    retry.add_argument(
        "--now", type=datetime.fromisoformat, help="UTC (default: latest reply's)"
    )

    record = add_job_command("record", _record)
    record.add_argument(
        "--until", type=datetime.fromisoformat, help="UTC; later rows wait"
    )

    add_job_command("merge-state", _merge_state)
    add_job_command("recover", _recover)
    add_job_command("backfill", _backfill)
    add_job_command("repair", _repair)

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--save", help="write the result as Parquet to this new folder")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser
