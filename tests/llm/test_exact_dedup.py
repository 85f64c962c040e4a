"""Tests for exact deduplication by radix partitioning."""

import duckdb

from basketlab.llm import drop_exact_duplicates, mark_exact_duplicates, queries
from basketlab.llm.exact_dedup import DIGIT_GROWTH, FIRST_DIGIT_BYTES
from basketlab.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    generate_edge_case_documents,
    create_documents_df,
    with_conflicting_columns,
)

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_query_matches_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_DUPLICATES_SQL)
    actual_df = queries.exact_duplicates(spark, folder)
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected.fetchall())


def test_handles_texts_that_end_or_differ_at_radix_digit_boundaries(spark, either_size):
    boundaries = (FIRST_DIGIT_BYTES, FIRST_DIGIT_BYTES * (1 + DIGIT_GROWTH))
    prefixes = [
        "x" * (boundary + offset) for boundary in boundaries for offset in (-1, 0)
    ]
    texts = [prefix + suffix for prefix in prefixes for suffix in ("", "é", "è", "\0")]
    docs = list(enumerate(texts * 2))
    expected = [(n, n % len(texts) + len(texts), 2, n >= len(texts)) for n, _ in docs]
    assert_rows_equal(
        mark_exact_duplicates(create_documents_df(spark, docs)).select(
            DEDUP_RESULT_COLUMNS
        ),
        expected,
    )


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_edge_case_documents())
    )
    expected = [(None, 7, 3, False), (7, 7, 3, False), (7, 7, 3, True), (7, 7, 1, True)]
    expected += [(None, None, 1, True), (None, 3, 2, False), (3, 3, 2, True)]
    assert_rows_equal(
        mark_exact_duplicates(docs_df).select(DEDUP_RESULT_COLUMNS), expected
    )
    expected_docs = [generate_edge_case_documents()[i] for i in (1, 3, 4, 6)]
    rows_by_doc = {row[:2]: row for row in docs_df.collect()}
    assert_rows_equal(
        drop_exact_duplicates(docs_df), [rows_by_doc[doc] for doc in expected_docs]
    )
