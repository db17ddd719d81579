"""Reports on feeds, stories, sites and the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wiredesk.operators import fanout, replies
from wiredesk.operators.feeds import split_polls
from wiredesk.operators.state import State
from wiredesk.operators.stories import filter_stories_with_guid
from wiredesk.plans.arrivals import Arrivals
from wiredesk.plans.delivery import Delivery, load_subscription_routes
from wiredesk.plans.ingest import Ingest
from wiredesk.reports import audits, feeds, sites, stories, syndication, traffic
from wiredesk.sources.scratch import materialize, make_scratch_path
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables, repartition_small_scan

KEY_SKETCHES = Table("key_sketches")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll results per feed to identify stale or currently failing feeds."""
    ingest = Ingest.of_all(InputTables(spark, data_dir))
    return feeds.feed_health(ingest.gated_polls, ingest.publishers)


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass each change detection stage, by day and feed type."""
    return feeds.ingest_funnel(Ingest.of_all(InputTables(spark, data_dir)))


def feed_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items added, edited or removed in each poll."""
    ingest = Ingest.of_all(InputTables(spark, data_dir))
    return feeds.item_changes(
        split_polls(ingest.polls, ingest.publishers, distinct=False)
    )


def story_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every story."""
    return stories.story_versions(
        Arrivals(InputTables(spark, data_dir), ["title"]).gated
    )


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories that a site subscribed to but never received, as input for a backfill."""
    arrivals = Arrivals(InputTables(spark, data_dir))
    routes = materialize(
        fanout.filter_servable_routes(load_subscription_routes(arrivals.inputs))
    )
    return stories.missed_deliveries(arrivals.gated, routes)


def taxonomy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the story subjects that have no matching tag on each site, ranked by impact."""
    inputs = InputTables(spark, data_dir)
    pairs = Delivery.of_arrivals(Arrivals(inputs, ["subjects"])).pairs
    return stories.taxonomy_gaps(pairs, inputs.taxonomy)


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of feeds that share stories and report which feed supplies them first."""
    return syndication.feed_overlap(_load_stories_with_guid(spark, data_dir))


def feed_origin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feeds as original sources of syndicated stories, to prioritize polling."""
    return syndication.feed_origin_rank(_load_stories_with_guid(spark, data_dir))


def duplicate_story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate stories that have different guids."""
    posts = _load_stories_with_guid(spark, data_dir, "post_title", "content")
    return syndication.duplicate_groups(posts)


def site_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-attempt successes, successful retries and failures by site and request kind."""
    inputs = InputTables(spark, data_dir)
    return sites.site_reliability(_load_outcomes(inputs), inputs.subscribers)


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a site rejected every request and count the affected stories."""
    inputs = InputTables(spark, data_dir)
    return sites.site_outages(_load_outcomes(inputs), inputs.subscribers)


def incomplete_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that are undelivered, duplicated or partially complete."""
    return sites.incomplete_deliveries(_load_outcomes(InputTables(spark, data_dir)))


def approx_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail reply latency per site, for tuning timeouts."""
    inputs = InputTables(spark, data_dir)
    attempts = replies.join_first_attempts(inputs.site_requests, inputs.site_replies)
    return sites.reply_latency(attempts, inputs.subscribers)


def duplicate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each site's delivery records as sorted text, flagging suspected duplicates."""
    report = audits.duplicate_report(
        State.from_journal(InputTables(spark, data_dir).state_writes)
    )
    audits.write_duplicate_report(
        report, f"{output_dir or make_scratch_path(spark, 'report')}/duplicates"
    )
    return report


def state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored state for broken references and unfinished work."""
    return audits.audit_state(
        State.from_journal(InputTables(spark, data_dir).state_writes)
    )


def site_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivery records with the posts read from each site."""
    inputs = InputTables(spark, data_dir)
    site_posts = replies.parse_site_posts(
        repartition_small_scan(inputs.site_posts, "read_id")
    )
    return audits.reconcile_sites(State.from_journal(inputs.state_writes), site_posts)


def approx_active_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct gate keys, for sizing state that never expires.

    Each run appends its sketches to those saved in ``output_dir``, so it needs only new sightings.
    """
    store = TableStore.at(spark, output_dir)
    store.commit(
        {
            KEY_SKETCHES: traffic.build_daily_sketches(
                InputTables(spark, data_dir).sightings
            )
        }
    )
    return traffic.estimate_active_keys(store.read(KEY_SKETCHES))


def hot_gate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that each account for more than 0.5% of all gate traffic."""
    return traffic.find_hot_keys(InputTables(spark, data_dir).sightings)


def _load_stories_with_guid(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return filter_stories_with_guid(
        Arrivals(InputTables(spark, data_dir), columns).readable()
    )


def _load_outcomes(inputs: InputTables) -> DataFrame:
    return replies.request_outcomes(inputs.site_requests, inputs.site_replies)
