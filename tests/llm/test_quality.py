"""Tests for quality metrics and the pass/fail results of quality rules."""

import re

from basketlab.llm import Rule, filter_quality, judge_quality, queries
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import (
    LANGUAGES,
    generate_edge_case_documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_counts_match_brute_force(spark, docs, folder):
    rows_by_id = {
        row["doc_id"]: row for row in queries.quality_report(spark, folder).collect()
    }
    assert len(rows_by_id) == len(docs)
    for doc_id, text in docs:
        num_words, *_, num_repeated = counts = compute_quality_counts(text)
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            num_words < 50 or 100 * num_repeated > 50 * num_words,
        )
        assert not (rows_by_id[doc_id]["base_failed"] and rows_by_id[doc_id]["kept"])


def test_each_rule_rejects_violations_and_accepts_clean_text(spark):
    clean_text = generate_text("clean", 170)
    # Synthetic low-quality texts, each violating exactly one rule.
    invalid_texts = {
        "length": generate_text("short", 49),
        "repeated_words": " ".join(clean_text.split() * 2),
        "word_length": " ".join(w * 4 if len(w) > 3 else w for w in clean_text.split()),
        "symbols": clean_text.replace(" ", " #", 18),
        "letterless_words": f"{clean_text} {' '.join(map(str, range(1000, 1050)))}",
        "stop_words": " ".join(word for word in clean_text.split() if len(word) > 3),
        "repeated_lines": clean_text + "\nmenu" * 7,
        "bullet_lines": "• " + clean_text.replace("\n", "\n - "),
        "ellipsis_lines": clean_text.replace("\n", "... \n"),
    }
    docs = [(0, text) for text in invalid_texts.values()] + [
        (0, generate_text(1, 50, lang)) for lang in LANGUAGES
    ]
    expected = [(text, [rule_name], False) for rule_name, text in invalid_texts.items()]
    expected += [(text, [], True) for _, text in docs[len(invalid_texts) :]]
    result_df = judge_quality(create_documents_df(spark, docs))
    assert_rows_equal(result_df.select("text", "failed_rules", "kept"), expected)


def test_bounds_are_inclusive_and_zero_denominator_passes(spark):
    docs_df = create_documents_df(spark, [(1, "a #"), (2, "a # #"), (3, None)])
    rule = Rule("half", "n_symbols", per="n_words", most=0.5)
    assert_rows_equal(filter_quality(docs_df, [rule]).select("doc_id"), [(1,), (3,)])
    assert filter_quality(docs_df, []).count() == 3


def test_edge_case_rows_and_conflicting_columns_pass_through(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_edge_case_documents())
    )
    assert_rows_equal(
        filter_quality(docs_df), [row for row in docs_df.collect() if row["text"]]
    )
    assert dict(judge_quality(docs_df).dtypes)["kept"] == "boolean"


def test_filter_avoids_shuffle_and_computes_counts_once(spark, folder, capsys):
    filter_quality(queries.read_documents(spark, folder)).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert sum("split(" in line for line in plan.splitlines()) == 1
