"""Compare SQL-expressible corpus queries with their reference SQL on stored and edge-case documents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.queries import (
    load_expected_sql,
    filter_interactions,
    near_duplicate_groups,
    repeated_passages,
)
from tests.llm.support import EDGE_CASE_TEXTS, read_stored_rows
from tests.support import assert_same_rows, data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    "query", [near_duplicate_groups, repeated_passages, filter_interactions]
)
def test_query_matches_reference_sql(spark, tmp_path, query):
    texts = [
        text for (text,) in read_stored_rows("sf0.001", "documents", "text")
    ] + 2 * [*EDGE_CASE_TEXTS, "again " * 45]
    langs = [("en", "de", None)[index % 3] for index in range(len(texts))]
    documents = pa.table(
        {"doc_id": range(len(texts), 0, -1), "text": texts, "lang": langs}
    )
    connection = duckdb.connect()
    for name, table in (
        ("documents", documents),
        ("labels", pq.read_table(f"{data_dir('sf0.001')}/labels.parquet")),
    ):
        pq.write_table(table, tmp_path / f"{name}.parquet")
        connection.register(name, table)
    result = query(spark, str(tmp_path))
    expected = connection.sql(load_expected_sql(query))
    assert result.columns == expected.columns
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())
