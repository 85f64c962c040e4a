"""Tests for language identification: held-out accuracy and handling of undetermined languages."""

from random import Random
from zlib import crc32

from basketlab.llm import identify_languages, queries, train_language_filter
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    LANGUAGES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_texts_without_label_leakage(spark, tmp_path):
    true_labels = dict(enumerate([*LANGUAGES, "en", "en"] * 30))
    docs = [
        (n, generate_text(n, 5 + n, lang), "xx" if held_out(n) else lang)
        for n, lang in true_labels.items()
    ]
    predictions_df = queries.predicted_languages(spark, write_documents(tmp_path, docs))
    assert_rows_equal(
        predictions_df.drop("score"),
        [(n, held_out(n), lang) for n, lang in true_labels.items()],
    )
    assert predictions_df.where("score NOT BETWEEN 0.5 AND 1").isEmpty()


def test_corrects_for_false_positives_in_saturated_filter_slice(spark):
    def generate_random_text(letters, seed):
        return "".join(Random(seed).choices(letters + " ", k=3000))

    # Synthetic languages. The first has enough n-grams to nearly saturate its slice of the filter.
    alphabets = [
        "абвгдежзиклмн",
        *(chr(97 + 2 * n) + chr(98 + 2 * n) for n in range(11)),
    ]
    train_docs = [
        (n, generate_random_text(letters, n), letters)
        for n, letters in enumerate(alphabets)
    ]
    model = train_language_filter(create_documents_df(spark, train_docs), cell_bits=10)
    assert len(model.planes) == 2 and model.false_positive_rates().max() > 0.4
    test_df = create_documents_df(
        spark,
        [
            (n, generate_random_text(letters, 99 + n))
            for n, letters in enumerate(alphabets)
        ],
    )
    predictions_df = identify_languages(test_df, model)
    assert_rows_equal(
        predictions_df.where("score > 0.6").drop("score"), enumerate(alphabets)
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    train_docs = [(None, generate_text(0, 900, lang), lang) for lang in LANGUAGES] + [
        (1, None, "zz")
    ]
    model = train_language_filter(
        with_conflicting_columns(create_documents_df(spark, train_docs))
    )
    mostly_german = f"{generate_text(1, 100_000)} {generate_text(2, 120_000, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 🙂"),
        (None, "日本"),
        *[(5, mostly_german)] * 2,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "de", 0),
        *[(5, "de", 1)] * 2,
    ]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "ceil(score)"), expected
    )


def test_returns_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, [(1, "some words")])
    assert_rows_equal(
        identify_languages(docs_df, train_language_filter(docs_df)), [(1, "und", 0.0)]
    )
