"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``wiredesk.sources.tables``. Queries that write
tables also take ``output_dir``, the directory of their ``TableStore``. It defaults to a new
directory under ``spark.checkpoint.dir``.
"""

from importlib.resources import files


def duckdb_sql(query_name: str) -> str:
    """Load the equivalent DuckDB SQL for a query that has a ``.sql`` file in this package."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text("utf-8")
