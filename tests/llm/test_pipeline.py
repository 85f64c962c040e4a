"""Tests for the document-to-sequence pipeline stages and for all queries on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from basketlab.llm import queries
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_documents,
)

QUERIES = [
    queries.repeated_span_report,
    queries.quality_report,
    queries.language_model_scores,
    queries.source_mix,
    queries.exact_duplicates,
    queries.texts_without_repeated_lines,
    queries.predicted_languages,
    queries.packed_pieces,
    queries.shard_manifest,
    queries.near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        (n, generate_text(n, 100 + n), "en", ("a", "b", None)[n % 3]) for n in range(45)
    ]
    null_id_doc = (None, generate_text("nameless", 90), None, "a")
    low_quality_docs = [
        (50, None),
        (51, "too short", "en", "b"),
        (52, "buy it now " * 30, "en", "a"),
    ]
    duplicates = [(60, *clean_docs[0][1:]), clean_docs[2]]
    near_duplicate = (61, replace_random_words(clean_docs[1][1], 0, 1), "en", "a")
    folder = write_documents(
        tmp_path,
        [*clean_docs, null_id_doc, *low_quality_docs, *duplicates, near_duplicate],
    )

    docs_df = with_conflicting_columns(queries.read_documents(spark, folder))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes or name == "best_fit_packing"
        results.append(docs_df.collect())
    filtered, exact_deduped, near_deduped, mixed, packed = (
        Counter(row[0] for row in rows) for rows in results
    )
    assert filtered == Counter([*range(45), None, 60, 2, 61])
    assert exact_deduped == filtered - Counter(
        [0, 2]
    ) and near_deduped == exact_deduped - Counter([61])
    assert (
        mixed.keys() < near_deduped.keys()
        and max(mixed.values()) == 2
        and packed == mixed
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for totals, rows in ((source_sizes, results[2]), (sampled_sizes, results[3])):
        for row in rows:
            totals[row["source"]] += len(split_words(row["text"]))
    assert dict(sampled_sizes) == pytest.approx(
        compute_source_targets(source_sizes), abs=75
    )


def test_run_returns_chunks_of_retained_documents(spark, tmp_path):
    folder = write_documents(
        tmp_path, [(1, generate_text(1, 60)), (2, generate_text(1, 60)), (3, "junk")]
    )
    (chunk,) = corpus_pipeline.run(spark, folder).collect()
    assert (chunk["doc_id"], chunk["offset"], chunk["length"]) == (
        2,
        0,
        len(chunk["ids"]) / 4,
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_documents(tmp_path, [])).collect() == []
