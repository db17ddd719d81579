"""Test each query that has an exact result against the brute-force model and its reference SQL."""

from pathlib import Path

import duckdb
import pytest

from tests import model
from tests.compare import assert_rows
from wiredesk import queries
from wiredesk.cli import QUERIES
from wiredesk.sources.tables import SCHEMAS

QUERIES_WITH_SQL = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("*.sql")
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(spark, samples, name):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(queries.duckdb_sql(name))
        columns = [column[0] for column in cursor.description]
        expected = [dict(zip(columns, row)) for row in cursor.fetchall()]
    result_df = QUERIES[name](spark, str(data_dir))
    assert result_df.columns == columns
    assert_rows(result_df, expected)
