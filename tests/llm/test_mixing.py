"""Tests for per-source targets and balanced, unbiased sampling with the cube method."""

from collections import Counter

import numpy as np
import pytest

from basketlab.llm import Recipe, mix_sources, plan_mix, queries
from basketlab.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)


@pytest.fixture(scope="module")
def sourced():
    """Return documents from a skewed mix of sources: hot, too small for their weight, null, and empty."""
    sources = (
        ["hot"] * 300 + ["B"] * 90 + ["a"] * 4 + ["é"] * 60 + [""] * 30 + [None] * 25
    )
    docs = [
        (n, generate_text(n, n * 37 % 90), None, source)
        for n, source in enumerate(sources)
    ]
    return [*docs, (-1, None, None, "silent"), (-2, None, None, "hot")]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    num_cells = 4000
    num_units = 30
    sizes = rng.integers(0, 9, num_units)
    probs = rng.random(num_units)
    cell_ids = np.repeat(np.arange(num_cells), num_units)
    flight_probs = run_flight_phase(
        cell_ids,
        np.tile(sizes, num_cells),
        np.tile(probs, num_cells),
        np.arange(num_cells * num_units),
    )
    selected = run_landing_phase(
        cell_ids, np.tile(sizes, num_cells), flight_probs
    ).reshape(num_cells, num_units)
    flight_probs = flight_probs.reshape(num_cells, num_units)
    assert np.allclose(flight_probs.sum(axis=1), probs.sum())
    assert np.allclose(flight_probs @ sizes, probs @ sizes)
    assert ((flight_probs > 0) & (flight_probs < 1)).sum(
        axis=1
    ).max() <= MAX_LANDING_UNITS
    assert flight_probs.mean(axis=0) == pytest.approx(probs, abs=0.03)
    assert (
        set(selected.ravel()) == {0, 1}
        and np.abs(selected.sum(axis=1) - probs.sum()).max() < 2
    )
    assert np.abs((selected - probs) @ sizes).max() <= sizes.max() / 2


def test_sources_reach_their_capped_targets(spark, sourced, tmp_path):
    plan_df = queries.source_mix(spark, write_documents(tmp_path, sourced))
    rows_by_id = {row["doc_id"]: row for row in plan_df.collect()}
    source_sizes = Counter()
    sampled_sizes = Counter()
    doc_counts = Counter()
    copy_counts = Counter()
    for doc_id, text, _, source in sourced:
        source_sizes[source] += len(split_words(text))
        sampled_sizes[source] += rows_by_id[doc_id]["taken"]
        doc_counts[source] += 1
        copy_counts[source] += rows_by_id[doc_id]["copies"]
    targets = compute_source_targets(source_sizes)
    assert targets["a"] == 3 * source_sizes["a"] and len(rows_by_id) == len(sourced)
    for doc_id, text, _, source in sourced:
        sampling_rate = targets[source] / max(source_sizes[source], 1)
        assert rows_by_id[doc_id][1:3] == (len(split_words(text)), source_sizes[source])
        assert rows_by_id[doc_id]["target"] == pytest.approx(targets[source])
        assert abs(rows_by_id[doc_id]["copies"] - sampling_rate) < 1
        assert abs(sampled_sizes[source] - targets[source]) <= 45
        assert abs(copy_counts[source] - sampling_rate * doc_counts[source]) < 2


def test_multilevel_sampling_is_balanced_and_independent_of_partitioning(
    spark, sourced
):
    recipe = Recipe({"hot": 2, None: 1}, share=0.1, cell_size=32)
    plan_rows = plan_mix(create_documents_df(spark, sourced, 1), recipe).collect()
    assert_rows_equal(
        plan_mix(create_documents_df(spark, sourced[::-1], 5), recipe), plan_rows
    )
    total_size = sum(row["size"] for row in plan_rows)
    for source, share in [("hot", 0.2 / 3), (None, 0.1 / 3), ("", 0), ("B", 0)]:
        sampled_size = sum(row["taken"] for row in plan_rows if row["source"] == source)
        assert sampled_size == pytest.approx(share * total_size, abs=45 if share else 0)


def test_mix_upsamples_edge_case_rows_as_planned(spark, either_size):
    rows = [(None, "a b", None, "x")] * 2 + [
        (None, "c d", None, "x"),
        (1, "e " * 6, None, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    recipe = Recipe({"x": 1})
    assert_rows_equal(
        plan_mix(docs_df, recipe).select("doc_id", "copies"), [(None, 2)] * 3 + [(1, 0)]
    )
    assert_rows_equal(
        mix_sources(docs_df, recipe), docs_df.where("source = 'x'").collect() * 2
    )
