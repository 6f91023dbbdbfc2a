"""Tests that corpus queries with a SQL equivalent return the same rows as that SQL run in DuckDB."""

import duckdb
import pytest

from mailtremor.llm import queries, queries_sql
from mailtremor.llm.tables import SCHEMAS
from tests.comparison import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries_sql.PAGE_RECORDS),
        (queries.nearest_embeddings, queries_sql.LARGEST_INNER_PRODUCTS),
    ],
    ids=["archived pages", "nearest embeddings"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, statement):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(
                f"{medium_tables}/{table_name}.parquet"
            ).create_view(table_name)
        assert (
            assert_tables_equal(
                query(spark, medium_tables), connection.sql(statement).to_arrow_table()
            )
            > 0
        )
