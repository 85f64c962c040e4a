"""Tests for suffix sorting and repeated span removal against a brute-force reference."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlab.llm import queries, remove_repeated_spans
from basketlab.llm.suffix_sort import PrefixHashes, sort_suffixes
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpus import (
    generate_edge_case_documents,
    create_documents_df,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(st.text("\0ab", min_size=12, max_size=80), st.integers(1, 9))
def test_suffixes_are_sorted_within_their_groups(text, depth):
    starts = np.arange(len(text) - depth + 1)
    data = np.frombuffer(text.encode(), np.uint8)
    group_sizes = np.array([3, len(starts) - 3])
    suffixes, differs_from_previous = sort_suffixes(data, starts, group_sizes, depth)
    windows = [text[start : start + depth] for start in starts]
    actual = [windows[start] for start in suffixes]
    assert actual == sorted(windows[:3]) + sorted(windows[3:])
    assert sorted(suffixes) == list(starts)
    assert list(differs_from_previous) == [
        a != b for a, b in zip([None, *actual], actual)
    ]


def test_suffix_sort_handles_hash_collisions():
    data = np.frombuffer(b"baxaby", np.uint8)
    # With base 1 a hash is a plain sum, so "ba" collides with "ab".
    assert PrefixHashes(data, 1).precedes(np.array([0]), np.array([3]), 3)
    suffixes, _ = sort_suffixes(data, np.array([0, 3]), np.array([2]), 3, base=1)
    assert list(suffixes) == [3, 0]


def test_report_matches_brute_force(spark, docs, folder):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in find_repeated_spans(docs, 50)
    ]
    assert_rows_equal(queries.repeated_span_report(spark, folder), expected)


@pytest.mark.parametrize("length, crowd", [(8, 0), (39, 500), (50, 2)])
def test_block_splitting_and_hot_anchors_do_not_change_spans(spark, length, crowd):
    rng = Random(length)
    fragments = ["".join(rng.choices("abé", k=rng.randint(1, 70))) for _ in range(25)]
    docs = [
        (rng.randrange(60), "".join(rng.choices(fragments, k=n % 9))) for n in range(90)
    ]
    result_df = remove_repeated_spans(
        create_documents_df(spark, docs), length, block_bytes=1500, crowd=crowd
    )
    assert_rows_equal(result_df, find_repeated_spans(docs, length))


def test_match_requires_min_length_within_one_document(spark):
    text = "".join(map(chr, range(33, 133)))[:90]
    docs = [
        (1, text[:49]),
        (2, text[49:]),
        (3, text),
        (4, f"!{text[5:55]}!"),
        (5, text[5:54]),
    ]
    result_df = remove_repeated_spans(
        create_documents_df(spark, docs, partitions=1)
    ).select("doc_id", "spans")
    assert_rows_equal(result_df, [(1, []), (2, []), (3, []), (4, [(1, 51)]), (5, [])])


def test_null_ids_sort_last_and_equal_ids_do_not_deduplicate_each_other(spark):
    result_df = remove_repeated_spans(
        with_conflicting_columns(
            create_documents_df(spark, generate_edge_case_documents())
        )
    )
    assert_rows_equal(
        result_df, find_repeated_spans(generate_edge_case_documents(), 50)
    )
