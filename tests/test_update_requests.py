"""Updating a few posts must not shuffle the text of every story."""

import re

from pyspark.sql.functions import concat, lit

from wiredesk.operators import wordpress
from wiredesk.sources.scratch import materialize

NUM_STORIES = 5000
PAIR_COLUMNS = (
    *("sub_key", "delivered_key", "content_key", "feed_key"),
    *("api_url", "post_id", "check_field", "check_value"),
)


def test_shuffles_only_text_of_updated_stories(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stories_df = spark.range(NUM_STORIES).toDF("arrival_id")
    text = concat(lit("story "), "arrival_id")
    posts_df = stories_df.withColumns(
        dict.fromkeys(wordpress.STORY_JSON_FIELDS.values(), text)
    )
    pairs_df = stories_df.where("arrival_id % 1000 = 7").withColumns(
        dict.fromkeys(PAIR_COLUMNS, lit("1"))
    )

    requests_df = wordpress.build_update_requests(
        materialize(pairs_df), materialize(posts_df), ["arrival_id"]
    )
    actual = sorted((row.arrival_id, row.detail) for row in requests_df.collect())
    assert actual == [(i, f"story {i}") for i in range(7, NUM_STORIES, 1000)]

    requests_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < NUM_STORIES / 100
