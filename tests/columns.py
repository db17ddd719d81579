"""Schema assertion for a query's column names, types and order."""

from pyspark.sql.types import DataType


def assert_columns(df, expected_ddl):
    assert df.schema.simpleString() == DataType.fromDDL(expected_ddl).simpleString()
