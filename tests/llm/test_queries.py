import duckdb
import pytest

from tests.comparing import assert_matches_sql
from tickbars.llm import equivalent_sql, queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.shared_line_removal, equivalent_sql.LINE_DEDUP_SQL),
        (queries.nearest_vectors, equivalent_sql.TOP_K_SEARCH_SQL),
    ],
    ids=["shared_line_removal", "nearest_vectors"],
)
def test_query_matches_equivalent_sql(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert_matches_sql(query(spark, data_dir).toArrow(), connection, sql)
