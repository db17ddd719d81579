"""Full XPath 1.0 via Spark's ``xpath_string``, guarded so that bad documents cannot fail a task."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    reflect,
    regexp_replace,
    struct,
    when,
    xpath_string,
)

from wiredesk.functions import xml
from wiredesk.functions.columns import ColumnOrName

# Java's XPath recurses once per nesting level. The default assumes a 1 MB thread stack (-Xss).
MAX_DEPTH_CONFIG_KEY = "spark.wiredesk.maxXPathDepth"
DEFAULT_MAX_DEPTH = 4000

# Maps each `xml.document_stats` metric to the system property that limits it in Java's XML parser.
_PARSER_LIMITS = {
    "depth": "jdk.xml.maxElementDepth",
    "name_length": "jdk.xml.maxXMLNameLimit",
    "attributes": "jdk.xml.elementAttributeLimit",
}
_NO_LIMIT = 2**31 - 1

# The text is already decoded, and Java rejects byte order marks and unknown XML versions.
_PROLOG_PATTERN = r"\A\x{FEFF}?(?:<\?xml\s[^>]*+>)?"
# Matches up to the next prefixed tag's colon, skipping CDATA, comments and processing instructions.
_UP_TO_PREFIX_COLON_PATTERN = (
    r"(?s)\G((?:[^<]++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|<(?!/?[^\s/>:]++:))*+"
    r"</?[^\s/>:]++):"
)


def with_xpath_values(
    df: DataFrame, document: ColumnOrName, expressions: Mapping[str, str]
) -> DataFrame:
    """Add ``well_formed``, ``xpath_error`` and one string column per named XPath expression.

    Namespaces are not resolved: ``p`` matches unprefixed elements, and ``x:p`` is addressed as
    ``x.p``. The values are null if the document is malformed.

    Java's limits on depth, name length and attribute count are disabled JVM-wide on each executor,
    unless set explicitly at startup. A document that exceeds those limits, or is too deep for the
    stack, also gets null values, and its ``xpath_error`` names the setting to increase.

    Raises:
        ValueError: if an expression is invalid. Raised before any document is read.
    """
    for name, expression in expressions.items():
        _validate_xpath(df.sparkSession, name, expression)
    stats = col("_extent")
    max_depth = int(
        df.sparkSession.conf.get(MAX_DEPTH_CONFIG_KEY, str(DEFAULT_MAX_DEPTH))
    )
    error = when(stats["depth"] > max_depth, MAX_DEPTH_CONFIG_KEY)
    for metric, property_name in _PARSER_LIMITS.items():
        error = error.when(
            col("_limits")[metric].between(1, stats[metric] - 1), property_name
        )
    limits = struct(
        *(
            _disable_parser_limit(name).alias(metric)
            for metric, name in _PARSER_LIMITS.items()
        )
    )
    normalized_xml = regexp_replace(
        regexp_replace(document, _PROLOG_PATTERN, ""),
        _UP_TO_PREFIX_COLON_PATTERN,
        "$1.",
    )
    values = {
        name: xpath_string("_plain", lit(path)) for name, path in expressions.items()
    }
    return (
        df.withColumns({"_extent": xml.document_stats(document), "_limits": limits})
        .withColumns({"well_formed": stats.isNotNull(), "xpath_error": error})
        .withColumn(
            "_plain", when(col("well_formed") & isnull("xpath_error"), normalized_xml)
        )
        .withColumns(values)
        .drop("_extent", "_limits", "_plain")
    )


def _disable_parser_limit(property_name: str) -> Column:
    """Disable a limit in the task's JVM unless already set. Return its previous value, or null."""

    def call_system(method: str, value: Column) -> Column:
        return reflect(lit("java.lang.System"), lit(method), lit(property_name), value)

    return call_system(
        "setProperty", call_system("getProperty", lit(str(_NO_LIMIT)))
    ).try_cast("int")


def _validate_xpath(spark: SparkSession, name: str, expression: str) -> None:
    # Spark treats an empty expression as null, so append a space to force it to be parsed.
    probe = xpath_string(lit("<a/>"), lit(f"{expression} "))
    try:
        spark.sql("VALUES (1)").select(probe).collect()
    except (Py4JJavaError, PySparkException) as error:
        raise ValueError(
            f"column {name!r}: invalid XPath 1.0 expression {expression!r}"
        ) from error
