"""Tests for LSH forest deduplication against a brute-force pairwise comparison."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlab.llm import (
    Similarity,
    drop_near_duplicates,
    mark_near_duplicates,
    minhash,
    queries,
)
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import find_near_duplicates, build_shingles
from tests.llm.corpus import (
    generate_edge_case_documents,
    replace_random_words,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def generate_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \n ", max_size=60), min_size=1),
    st.sampled_from([1, 2, 5, 40]),
)
def test_shingles_are_counted_exactly(texts, width):
    _, counts = minhash.hash_shingles(pa.array(texts), width)
    assert list(counts) == [len(build_shingles(text, width)) for text in texts]


def test_signature_match_rate_approximates_jaccard_similarity():
    texts = [
        generate_numbered_words(1000 * n + k, 1000 * n + k + 450)
        for n in range(200)
        for k in (0, 50)
    ]
    signatures = minhash.compute_signatures(
        *minhash.hash_shingles(pa.array(texts), 1), size=128, seed=0
    )
    bands = minhash.hash_bands(signatures, 4)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.8**4, abs=0.02)


def test_pairs_at_threshold_match_when_parity_map_sizes_differ(spark):
    sizes = [
        size
        for boundary in (32, 64, 128, 1024)
        for size in (boundary, boundary * 5 // 4)
    ]
    starts = [n // 2 * 2000 for n in range(len(sizes))]
    docs = enumerate(
        generate_numbered_words(start, start + size)
        for start, size in zip(starts, sizes)
    )
    result_df = mark_near_duplicates(
        create_documents_df(spark, docs), Similarity(width=1)
    )
    assert_rows_equal(
        result_df, [(n, size, n - n % 2, n % 2 == 0) for n, size in enumerate(sizes)]
    )


def test_query_matches_brute_force(spark, docs, folder):
    assert_rows_equal(
        queries.near_duplicates(spark, folder), find_near_duplicates(docs, 2)
    )


def test_handles_chains_borderline_pairs_and_large_cluster_with_outliers(spark):
    chain = [generate_numbered_words(10 * n, 10 * n + 94) for n in range(12)]
    below_threshold = [
        generate_numbered_words(1000 + 11 * n, 1099 + 11 * n) for n in range(4)
    ]
    cluster = [
        replace_random_words(generate_text("group", 150), n, 1 if n < 130 else 4)
        for n in range(160)
    ]
    docs = list(enumerate(chain[::2] + below_threshold + cluster + chain[1::2]))
    expected = find_near_duplicates(docs, 5)
    assert 6 < sum(is_kept for *_, is_kept in expected) < 36
    result_df = mark_near_duplicates(
        create_documents_df(spark, docs), Similarity(region_size=12)
    )
    assert_rows_equal(result_df, expected)


def test_variants_matching_only_the_original_form_one_cluster(spark):
    def generate_variant(seed):
        changed_positions = Random(seed).sample(range(100), 10)
        return " ".join(
            f"c{seed}w{k}" if k in changed_positions else f"w{k}" for k in range(100)
        )

    docs = list(
        enumerate([generate_numbered_words(0, 100), *map(generate_variant, range(300))])
    )
    assert sum(is_kept for *_, is_kept in find_near_duplicates(docs[1:], 1)) == 300
    expected = find_near_duplicates(docs, 1)
    assert sum(is_kept for *_, is_kept in expected) == 1
    result_df = mark_near_duplicates(
        create_documents_df(spark, docs), Similarity(width=1, region_size=8)
    )
    assert result_df.where("kept").count() == 1
    assert_rows_equal(result_df, expected)


def test_marks_edge_case_rows_and_keeps_one_per_cluster(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_edge_case_documents())
    )
    expected = [(None, 76, 7, False), *[(7, 76, 7, True)] * 3, (None, 76, None, True)]
    assert_rows_equal(
        mark_near_duplicates(docs_df),
        [*expected, (None, 0, None, True), (3, 0, 3, True)],
    )
    rows_by_doc = {row[:2]: row for row in docs_df.collect()}
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [rows_by_doc[doc] for doc in generate_edge_case_documents()[2:]],
    )
