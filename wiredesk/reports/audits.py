"""State consistency checks and reconciliation against subscriber sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    split_part,
    substring,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import null_to_empty
from wiredesk.operators.gates import RESET_VALUE
from wiredesk.operators.joins import lookup_join, union_all
from wiredesk.operators.ordered import running_count_if, latest, with_running_aggregates
from wiredesk.operators.replies import get_latest_site_posts
from wiredesk.operators.state import State
from wiredesk.sources.scratch import materialize

# Lines that share a prefix of this length are suspected to refer to the same post id.
ID_PREFIX_LENGTH = 5


def duplicate_report(state: State) -> DataFrame:
    """Build one ``line`` per delivery record, numbered within each site.

    A line is ``flagged`` if its prefix matches that of the previous line.
    """
    records = state.delivery_records().all_records("id", "title")
    line = format_string("%s, pubkey: %s title:%s", "id", "state_key", "title")
    site_name = split_part("state_key", lit(":"), lit(3))
    lines = materialize(
        records.select("state_key", site_name.alias("site_name"), line.alias("line"))
    )
    prefix = lower(substring("line", 1, ID_PREFIX_LENGTH))
    aggregates = {
        "lines_before": running_count_if(lit(True)),
        "last_start": latest(prefix),
    }
    return with_running_aggregates(
        lines, ["site_name"], ["line", "state_key"], aggregates
    ).select(
        *lines.columns,
        (col("lines_before") + 1).alias("line_no"),
        prefix.eqNullSafe(col("last_start")).alias("flagged"),
    )


def write_duplicate_report(report: DataFrame, path: str) -> None:
    """Write the report as tab-separated text. Sorting the files by name gives the report order."""
    sanitized_line = regexp_replace("line", r"[\t\r\n]", " ")
    flag = when(col("flagged"), "DUPLICATE").otherwise("")
    text = concat_ws("\t", "site_name", "line_no", flag, sanitized_line)
    report.orderBy("site_name", "line_no").select(text).write.text(path)


def audit_state(state: State) -> DataFrame:
    """Report broken references and unfinished work, one row per ``state_key`` and ``finding``."""
    entries = materialize(
        state.all_records("id", "postid", "location", "md5").withColumn(
            "part", keys.delivery_key_kind("state_key")
        )
    )
    key_kind = col("part")
    records = entries.where(key_kind == "record")

    parents = records.select(
        col("state_key").alias("parent"),
        col("id").alias("post_id"),
        lit(True).alias("found"),
    )
    children = entries.where(key_kind != "record").withColumn(
        "parent", keys.parent_delivery_key("state_key")
    )
    with_location = records.where(isnotnull("location"))
    shared_locations = with_location.groupBy("location").count().where(col("count") > 1)

    return union_all(
        [
            _explode_findings(
                entries,
                no_post_id=(key_kind == "record") & (null_to_empty("id") == ""),
                awaiting_retry=col("md5") == RESET_VALUE,
            ),
            _explode_findings(
                lookup_join(children, parents, ["parent"]),
                orphan_child=isnull("found"),
                post_id_mismatch=(key_kind == "image")
                & (col("postid") != col("post_id")),
            ),
            _explode_findings(
                lookup_join(with_location, shared_locations, ["location"], "left_semi"),
                shared_location=lit(True),
            ),
        ]
    )


def reconcile_sites(state: State, site_posts: DataFrame) -> DataFrame:
    """Join delivery records to the latest successful read of each post, by location.

    Each record is classified as ``not_found``, ``other_story``, ``title_differs`` or ``match``.
    Posts without a record are ``unrecorded``.
    """
    records = (
        state.delivery_records()
        .records("delivered_key", post_location="location", stored_title="title")
        .where(isnotnull("post_location"))
    )
    column_renames = {"title": "live_title", "delivered_key": "live_key"}
    live_posts = materialize(
        get_latest_site_posts(site_posts).withColumnsRenamed(column_renames)
    )

    # Use a left join plus an anti join: Spark cannot split a skewed key in a full outer join.
    recorded = lookup_join(records, live_posts, ["post_location"])
    locations = records.select("post_location").distinct()
    unrecorded = live_posts.join(locations, "post_location", "left_anti")
    return recorded.unionByName(unrecorded, allowMissingColumns=True).select(
        "post_location",
        null_to_empty("delivered_key").alias("delivered_key"),
        when(isnull("delivered_key"), "unrecorded")
        .when(isnull("read_id"), "not_found")
        .when(col("live_key") != col("delivered_key"), "other_story")
        .when(~col("stored_title").eqNullSafe(col("live_title")), "title_differs")
        .otherwise("match")
        .alias("finding"),
        "stored_title",
        "live_title",
    )


def _explode_findings(df: DataFrame, **conditions: Column) -> DataFrame:
    findings = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.select("state_key", explode(array_compact(findings)).alias("finding"))
