"""XSLT 1.0 as a column function that runs in the executor JVMs.

Spark has no XSLT function, but every Java runtime includes a processor. ``ApplyStylesheet.java``
wraps it as a UDF. It is compiled on first use by Janino, which Spark bundles for code generation,
so no build step or JDK is needed.
"""

from __future__ import annotations

import io
from importlib.resources import files
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    call_udf,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from pyspark.sql.types import DataType

from wiredesk.functions.columns import ColumnOrName, as_column
from wiredesk.sources.scratch import ScratchFolder

_UDF_NAME = "wiredesk_apply_stylesheet"
_RESULT_SCHEMA = "output string, error string"

# Match everything through the root element's name, and then the rest of its start tag.
_UP_TO_ROOT_NAME_PATTERN = r"(?s)\A(?:[^<]++|<\?.*?\?>|<!--.*?-->)*+<[^\s/>]++"
_REST_OF_TAG_PATTERN = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)"""
_PREFIX_PATTERN = r"(?:<|\s(?=[\w.:-]++\s*+=))(?!xml(?:ns)?:)([A-Za-z_][\w.-]*+):"


def apply_stylesheet(
    spark: SparkSession, stylesheet: Column, document: ColumnOrName
) -> Column:
    """Transform the document and return a struct with either the ``output`` or the ``error``.

    Returns null if either input is null. A stylesheet that does not compile fails the job. Call
    ``declare_prefixes`` first if the document may use undeclared namespace prefixes.
    """
    if not _is_udf_registered(spark):
        _register_udf(spark)
    return call_udf(_UDF_NAME, stylesheet, document)


def declare_prefixes(document: ColumnOrName) -> Column:
    """Bind each prefix that the root element does not declare to ``urn:undeclared:<prefix>``.

    XSLT requires namespace declarations, which are lost when an item is extracted from its feed.
    """
    root_tag = regexp_extract(
        document, _UP_TO_ROOT_NAME_PATTERN + _REST_OF_TAG_PATTERN, 1
    )
    undeclared_prefixes = array_except(
        regexp_extract_all(document, lit(_PREFIX_PATTERN), 1),
        regexp_extract_all(root_tag, lit(r"\sxmlns:([\w.-]+)"), 1),
    )
    declarations = transform(
        undeclared_prefixes,
        lambda prefix: format_string(' xmlns:%1$s="urn:undeclared:%1$s"', prefix),
    )
    replacement = concat(lit("$0"), array_join(declarations, ""))
    return regexp_replace(
        as_column(document), lit(_UP_TO_ROOT_NAME_PATTERN), replacement
    )


def _is_udf_registered(spark: SparkSession) -> bool:
    """Check the session's function registry; ``spark.catalog`` would also open the metastore."""
    identifier = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.FunctionIdentifier"
    )(_UDF_NAME)
    return (
        spark._jsparkSession.sessionState()
        .functionRegistry()
        .functionExists(identifier)
    )


def _register_udf(spark: SparkSession) -> None:
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        files(__package__).joinpath("ApplyStylesheet.java").read_text("utf-8")
    )
    jar = io.BytesIO()
    with ZipFile(jar, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(class_name.replace(".", "/") + ".class", bytecode)
    jar_path = ScratchFolder(spark).write_file(f"{uuid4().hex}.jar", jar.getvalue())
    spark.sql(f'ADD JAR "{jar_path}"')
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    udf = loader.loadClass("wiredesk.ApplyStylesheet").newInstance()
    result_type = spark._jsparkSession.parseDataType(
        DataType.fromDDL(_RESULT_SCHEMA).json()
    )
    spark._jsparkSession.udf().register(_UDF_NAME, udf, result_type)
