"""Story export and import as XML or JSON Lines. Both formats round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, struct

_SCALAR_COLUMNS = ("arrival_id", "guid", "title")
_SCALAR_SCHEMA = "arrival_id bigint, guid string, title string"


def write_story_xml(stories: DataFrame, path: str) -> None:
    """Write stories to a new folder as XML, with root tag ``stories`` and row tag ``story``."""
    subjects = struct(col("subjects").alias("subject")).alias("subjects")
    stories.select(*_SCALAR_COLUMNS, subjects).write.xml(
        path, rootTag="stories", rowTag="story"
    )


def read_story_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_story_xml``, failing on malformed records."""
    stories = spark.read.xml(
        path,
        rowTag="story",
        schema=f"{_SCALAR_SCHEMA}, subjects struct<subject: array<string>>",
        ignoreSurroundingSpaces=False,
        mode="FAILFAST",
    )
    return stories.withColumn("subjects", coalesce("subjects.subject", array()))


def write_story_json(stories: DataFrame, path: str) -> None:
    """Write stories to a new folder as JSON Lines."""
    stories.select(*_SCALAR_COLUMNS, "subjects").write.json(path)


def read_story_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_story_json``, failing on malformed records."""
    return spark.read.json(
        path, f"{_SCALAR_SCHEMA}, subjects array<string>", mode="FAILFAST"
    )
