"""Small synthetic corpora, including edge cases that every operator must handle."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketlab.scaling.limits import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Syllables and stop words for each synthetic language.
LANGUAGES = {
    "en": ("th ing er wh st ed ly ble on", "the of and to is"),
    "fr": ("eau é oi que aux è ç ier ment", "le la les des pour"),
    "de": ("sch ung ei keit ü ge ver ä lich", "der die und das mit"),
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "kept row id key node size group count order number shard removed component a.b".split()


def generate_text(seed, n_words, lang="en"):
    """Generate lines of synthetic text in which every third word is a stop word."""
    rng, (syllables, stop_words) = Random(seed), map(str.split, LANGUAGES[lang])
    words = (
        (
            "".join(rng.choices(syllables, k=rng.randint(2, 4)))
            if n % 3
            else rng.choice(stop_words)
        )
        for n in range(n_words)
    )
    return "".join(
        word + (" " if n % 17 else "\n") for n, word in enumerate(words, 1)
    ).rstrip()


def replace_random_words(text, seed, n_replacements):
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = "".join(rng.choices("bdfkpvxz", k=3))
    return " ".join(words)


def generate_documents():
    """Generate `doc_id, text` rows with unique ids.

    Includes exact duplicates, near duplicates, a shared passage and edge-case texts.
    """
    passage = generate_text("passage", 60)
    base = generate_text("base", 200)
    texts = [
        *(
            generate_text(n, 40 + 9 * n, lang)
            for n, lang in enumerate([*LANGUAGES] * 8)
        ),
        *(
            f"{generate_text(-n, 30)} {passage} {generate_text(-n - 50, 70)}"
            for n in range(1, 13)
        ),
        *(replace_random_words(base, n, n % 7) for n in range(14)),
        *(None, "", " \t\n\x0b\x0c\r", None, "word", "WORD", "Word word", "12 + 34"),
        *(
            "naïve ÉTÉ 日本語のテキスト 🙂 " * 9,
            "a" * 700,
            "a" * 701,
            "la " * 300,
            "x\0y <|#",
        ),
        *[generate_text("long", 30_000)] * 2,
    ]
    ids = Random(0).sample(range(-20, 500), len(texts))
    return list(zip(ids, texts))


def generate_edge_case_documents():
    """Generate `doc_id, text` rows with null ids, an id shared by different texts, and duplicates."""
    first, second, third = (
        generate_text(seed, 80) for seed in ("first", "second", "third")
    )
    non_empty_docs = [(None, first), (7, first), (7, first), (7, second), (None, third)]
    return [*non_empty_docs, (None, None), (3, "")]


def create_documents_df(spark, docs, partitions=3):
    """Create a documents DataFrame from rows of `doc_id, text` with optional `lang, source`."""
    rows = [(*doc, None, None)[:4] for doc in docs]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(docs_df):
    extra_columns = (
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in CONFLICTING_COLUMNS
    )
    return docs_df.select("*", *extra_columns)


def write_documents(folder, docs):
    """Write rows to `documents.parquet` in `folder` and return the folder path."""
    columns = ["doc_id", "text", "lang", "source"]
    rows = [dict(zip(columns, doc), n_chars=len(doc[1] or "")) for doc in docs]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    table = pa.Table.from_pylist(rows, pa.schema(zip([*columns, "n_chars"], types)))
    pq.write_table(table, f"{folder}/documents.parquet")
    return str(folder)
