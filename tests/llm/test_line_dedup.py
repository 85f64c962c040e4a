"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from contextlib import suppress
from itertools import combinations, islice, pairwise, product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from basketlab.llm import edit_screens, line_dedup, queries, remove_repeated_lines
from basketlab.llm.edit_similarity import (
    max_edit_distance,
    edit_distance_upper_bound,
    is_edit_similar,
)
from basketlab.llm.shared_runs import run_width
from basketlab.llm.simhash import WORDS_PER_PART, block_masks, compute_fingerprints
from basketlab.llm.support import workspace
from basketlab.scaling.limits import create_local_df
from tests.helpers import assert_rows_equal, create_single_column_df
from tests.llm.brute_force import edit_distance, normalize_line, repeated_lines, simhash
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)


def compute_word_hashes(spark, texts):
    words = {word for text in texts for word in normalize_line(text or "").split()}
    return dict(
        create_single_column_df(spark, words, "word string")
        .select("word", F.xxhash64("word"))
        .collect()
    )


def generate_line(seed, num_words):
    return generate_text(seed, num_words).replace("\n", " ")


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Record the shuffle bytes written by each subsequent Workspace.store call."""
    block_manager = spark._jsc.sc().env().blockManager()
    local_dirs = list(block_manager.diskBlockManager().localDirsString())
    original_store = workspace.Workspace.store
    bytes_per_step = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def store_and_measure(*args):
        existing_files = list_shuffle_files()
        table = original_store(*args)
        bytes_per_step.append(0)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                bytes_per_step[-1] += file.stat().st_size
        return table

    monkeypatch.setattr(workspace, "FREE_SHUFFLES", {})
    monkeypatch.setattr(workspace.Workspace, "store", store_and_measure)
    return bytes_per_step


@pytest.mark.parametrize("rows, count", [(0, 4), (10**8, 10), (10**12, 35)])
def test_any_three_bit_flips_leave_a_block_unchanged(rows, count):
    masks = block_masks(3, rows)
    assert len(masks) == count
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_packed_counters_match_reference_simhash_at_any_length(spark):
    long_line = " ".join(map("".join, product("abcdef", repeat=6)))
    lines = ["a", "a b a", generate_line(0, 9), generate_line(1, 60), long_line]
    hashes = compute_word_hashes(spark, lines)
    result_df = compute_fingerprints(
        create_local_df(spark, list(enumerate(lines)), "node int, text string")
    )
    unsigned = [fingerprint % 2**64 for _, fingerprint in sorted(result_df.collect())]
    assert unsigned == [simhash(line, hashes) for line in lines]


def test_fingerprint_stays_close_when_extra_word_splits_line_into_parts(spark):
    line = " ".join(map("".join, islice(product("abcdef", repeat=6), WORDS_PER_PART)))
    lines_df = create_local_df(
        spark, [(0, line), (1, f"the {line}")], "node int, text string"
    )
    (_, a), (_, b) = compute_fingerprints(lines_df).collect()
    assert ((a ^ b) % 2**64).bit_count() <= 3


def test_upper_bound_does_not_change_edit_similarity_result(spark):
    rng, pairs = Random(0), []
    for _ in range(400):
        line = " ".join(
            rng.choices(["a", "b", "ab", "bé", "abba"], k=rng.randint(1, 25))
        )
        edited_chars = (rng.choice(["", " ", "a b", *[char] * 12]) for char in line)
        pairs.append((line, " ".join("".join(edited_chars).split()) or "a"))
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    expected = [
        (a, b) for a, b in pairs if 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    assert 100 < len(expected) < 300
    assert_rows_equal(
        pairs_df.where(is_edit_similar(F.col("a"), F.col("b"), 0.8)), expected
    )
    rows_with_bound = pairs_df.withColumn(
        "bound", edit_distance_upper_bound(F.col("a"), F.col("b"))
    ).collect()
    assert all(bound >= edit_distance(a, b) for a, b, bound in rows_with_bound)


@pytest.mark.parametrize("phrase", ["la ", "one two one three "])
def test_upper_bound_stays_tight_on_repeated_phrases(spark, phrase):
    a, b = (F.lit(replace_random_words(phrase * 3000, seed, 10)) for seed in (1, 2))
    assert spark.range(1).select(edit_distance_upper_bound(a, b)).first()[0] < 400


def test_query_matches_brute_force(spark, tmp_path):
    notice = generate_line("notice", 50)
    texts = [
        f"{generate_text(n, 40)}\n{replace_random_words(notice, n, 1)}\n\n--\nPage {n} of 99."
        for n in range(25)
    ]
    # Reordered words have the same fingerprint but fail the edit similarity check.
    texts += [
        " ".join(sorted(notice.split())),
        f"  {notice.upper()}!\r\n",
        None,
        "",
        "ÉTÉ\nété\n",
    ]
    docs = list(enumerate(texts))
    expected = list(repeated_lines(docs))
    result_df = queries.texts_without_repeated_lines(
        spark, write_documents(tmp_path, docs[::-1])
    )
    assert_rows_equal(result_df.select("doc_id", "text", "removed_lines"), expected)
    assert sum(3 in removed for _, _, removed in expected) > 3 and expected[25][2] == []


@pytest.mark.parametrize("length", [5, 10, 20, 35, 65, 130, 515])
def test_random_edits_at_threshold_usually_preserve_a_shared_run(length):
    rng = Random(0)
    width = run_width(2 ** (length.bit_length() - 1), 0.8)
    num_missed = 0
    for _ in range(5000):
        positions = [-1, *sorted(rng.sample(range(length), length // 5)), length]
        num_missed += all(right - left <= width for left, right in pairwise(positions))
    assert num_missed <= 50


def test_line_matches_depend_only_on_edit_similarity(spark):
    # The typos are synthetic.
    def add_typos(line, num_typos):
        positions = Random(line).sample(range(len(line)), num_typos)
        return "".join("ж" if i in positions else char for i, char in enumerate(line))

    texts = []
    for n, num_words in enumerate([2, 3, 5, 10, 20, 30, 50] * 2):
        a, b, c, d = (generate_line(f"{prefix}{n}", num_words) for prefix in "abcd")
        texts += [
            a,
            replace_random_words(a, n, 1 + num_words // 10),
            b,
            add_typos(b, len(b) // 5),
        ]
        texts += [c, "z" * (len(c) // 4) + c, d, add_typos(d, len(d) // 5 + 1)]
    docs = list(enumerate(texts))
    expected = list(repeated_lines(docs))
    result_df = remove_repeated_lines(create_documents_df(spark, docs))
    assert (
        result_df.where("text = ''").count()
        == sum(not text for _, text, _ in expected)
        > 30
    )
    assert_rows_equal(result_df.select("doc_id", "text", "removed_lines"), expected)


def test_oversized_bucket_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_BUCKET", 5)
    docs = [
        (n, replace_random_words(generate_line("crowd", 20), n, 1 + n % 2))
        for n in range(60)
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, docs), max_distance=5)
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines"), list(repeated_lines(docs))
    )


def test_shuffle_size_stays_near_pass_budget_without_losing_matches(
    spark, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(line_dedup, "PASS_BYTES", 400_000, raising=False)
    # Each synthetic line is a single word, so only shared runs can match it to its near-duplicate.
    rng = Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyzé"
    lines = ["".join(rng.choices(alphabet, k=length)) for length in range(20, 620, 10)]
    duplicates = [f"{line[:5]}ж{line[5:]}" for line in lines]
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines + duplicates)))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        list(enumerate(lines + [""] * len(duplicates))),
    )
    assert 0 < max(shuffled_bytes) < 500_000


@pytest.mark.parametrize("similarity", [0.4, 0.7, 0.8, 0.95, 1.0])
def test_prefilters_keep_all_pairs_within_max_edit_distance(spark, similarity):
    # The lines and their edits are synthetic.
    rng = Random(0)
    alphabet = "aaaabcdeéж語🙂 "
    rows = []
    for n in range(1500):
        line = rng.choices(alphabet, k=rng.randint(1, 150))
        num_edits, edited = int(len(line) * (1 - similarity) + 1e-9), list(line)
        evenly_spaced = [i * len(line) // num_edits for i in range(num_edits)]
        end_ranges = range(num_edits), range(len(line) - num_edits, len(line))
        positions = rng.choice(
            [
                evenly_spaced,
                *end_ranges,
                sorted(rng.sample(range(len(line)), num_edits)),
            ]
        )
        edit_templates = rng.choices(["", "z", "z{}", "{}ю"], k=2)
        for i, position in enumerate(positions):
            edited[position] = edit_templates[2 * i // num_edits].format(
                edited[position]
            )
        rows.append(
            (2 * n, 2 * n + 1, *rng.sample(["".join(line), "".join(edited)], 2))
        )
    pairs_df = create_local_df(
        spark, rows, "a int, b int, text_a string, text_b string"
    )
    expected = [row[:2] for row in rows]

    encoded_cols = {
        name: edit_screens.last_bytes(F.col(name)) for name in ("text_a", "text_b")
    }
    assert_rows_equal(
        edit_screens.with_enough_pieces(similarity, pairs_df.withColumns(encoded_cols)),
        expected,
    )
    sketches_df = pairs_df
    for side in "ab":
        length = F.length(f"text_{side}")
        max_edits = max_edit_distance(length, length, similarity).alias("allowed")
        char_counts_df = edit_screens.tallies(
            pairs_df.select(side, f"text_{side}").toDF("node", "text")
        )
        sketch = F.struct(
            length.alias("length"), max_edits, *edit_screens.CHAR_COUNT_COLUMNS
        )
        joined_df = sketches_df.join(char_counts_df, F.col(side) == F.col("node"))
        sketches_df = joined_df.select(
            *sketches_df.columns, sketch.alias(f"sketch_{side}")
        )
    passes_filter = edit_screens.passes_char_count_filter(
        F.col("sketch_a"), F.col("sketch_b")
    )
    assert_rows_equal(sketches_df.where(passes_filter).select("a", "b"), expected)


def test_piece_filter_keeps_pairs_with_null_text(spark):
    rows = [(0, 1, None, None), (0, 2, None, b"a" * 40), (2, 3, b"a" * 40, b"b" * 40)]
    pairs_df = create_local_df(
        spark, rows, "a int, b int, text_a binary, text_b binary"
    )
    assert_rows_equal(edit_screens.with_enough_pieces(0.8, pairs_df), [(0, 1), (0, 2)])


def test_skips_edit_distance_for_lines_sharing_only_a_phrase(
    spark, monkeypatch, either_size
):
    original_call = F.call_function

    def fail_on_dissimilar_pair(name, *args):
        distance = original_call(name, *args)
        return F.when(distance >= 0, distance).otherwise(
            F.raise_error("unlike lines compared")
        )

    monkeypatch.setattr(F, "call_function", fail_on_dissimilar_pair)
    # Each synthetic line is a single word, so only shared runs can match it to its near-duplicates.
    rng = Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyzé"
    lengths = [40, 90, 180, 400] * 10
    lines = [
        "thesamebeginning" + "".join(rng.choices(alphabet, k=length))
        for length in lengths
    ]
    duplicates = [f"{line[:i]}ж{line[i:]}" for line in lines[:4] for i in range(20, 40)]
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines + duplicates)))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        list(enumerate(lines + [""] * len(duplicates))),
    )


@pytest.mark.parametrize("similarity", [0.6, 0.8, 0.95, 1.0])
def test_bigram_filter_keeps_all_pairs_within_max_edit_distance(spark, similarity):
    # The lines and their edits are synthetic.
    rng, rows = Random(0), []
    for n in range(300):
        line = rng.choices("aaaabcdeéж語🙂 ", k=rng.randint(1, 400))
        num_edits, edited = int(len(line) * (1 - similarity) + 1e-9), list(line)
        edit_template = rng.choice(["", "z", "z{}", "{}ю"])
        for position in (i * len(line) // num_edits - n % 2 for i in range(num_edits)):
            edited[position] = edit_template.format(edited[position])
        rows += [(2 * n, "".join(line)), (2 * n + 1, "".join(edited))]
    dissimilar_rows = [(600, "ab" * 50), (601, "a" * 50 + "b" * 50)]
    counts_df = edit_screens.bigram_counts(
        create_local_df(spark, rows + dissimilar_rows, "node int, text string")
    )
    pairs_df = counts_df.toDF("a", "of_a").join(
        counts_df.toDF("b", "of_b"), F.expr("b = a ^ 1")
    )
    passes_filter = edit_screens.passes_bigram_filter(
        F.col("of_a"), F.col("of_b"), similarity
    )
    assert_rows_equal(
        pairs_df.where(passes_filter).select("a"), [(node,) for node, _ in rows]
    )


def test_skips_edit_distance_for_long_lines_with_different_words(
    spark, monkeypatch, either_size
):
    original_call = F.call_function

    def fail_on_dissimilar_pair(name, *args):
        distance = original_call(name, *args)
        return F.when(distance >= 0, distance).otherwise(
            F.raise_error("unlike lines compared")
        )

    monkeypatch.setattr(F, "call_function", fail_on_dissimilar_pair)
    # Each synthetic line is a single word, so only shared runs can match it to its near-duplicates.
    lines = ["la" * 50 + word * 600 for word in ("bcde", "fghi", "jkmé", "жю語o")]
    duplicates = [line[:length] for line, length in zip(lines, (2400, 2000))]
    chain = [lines[1][:1600], lines[1][:1280]]
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines + duplicates + chain)))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), list(enumerate(lines + [""] * 4))
    )


def test_small_edit_distance_workload_uses_all_partitions(
    spark, monkeypatch, either_size
):
    original_store = workspace.Workspace.store
    file_counts = []

    def store_and_count_files(work, df, *args):
        table = original_store(work, df, *args)
        if "levenshtein" in df._jdf.queryExecution().analyzed().toString():
            file_counts.append(len(table.frame.inputFiles()))
        return table

    monkeypatch.setattr(workspace.Workspace, "store", store_and_count_files)
    # Half of the synthetic lines match by fingerprint and the other half by shared runs.
    rng = Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyzé"
    lines = ["".join(rng.choices(alphabet, k=60)) + " a" for _ in range(80)]
    duplicates = [f"{line} a" for line in lines[:40]] + [
        f"ж{line}" for line in lines[40:]
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines + duplicates)))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), list(enumerate(lines + [""] * 80))
    )
    assert file_counts == [int(spark.conf.get("spark.sql.shuffle.partitions"))] * 2


def test_distinguishes_numbers_and_deduplicates_lines_without_letters(spark):
    # The date and totals are synthetic.
    first_text = "Total: 12\n2024-01-31\n \n---\n1+2"
    docs = [
        (1, first_text),
        (2, "Total: 98,400,113\n 2024-01-31\r\n \n---\n1-2\nTOTAL 12!"),
    ]
    expected = [(1, first_text, []), (2, "Total: 98,400,113\n \n1-2", [1, 3, 5])]
    result_df = remove_repeated_lines(create_documents_df(spark, docs))
    assert_rows_equal(result_df.select("doc_id", "text", "removed_lines"), expected)


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_line("long", 20_000)
    rows = [
        (None, "a\nb"),
        (7, "a\nc"),
        (7, "a\nc"),
        (8, "c"),
        (1, long_line),
        (2, f"{long_line} the"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines", "removed_lines"]
    expected = [
        (None, "b", 2),
        *[(7, "a\nc", 2)] * 2,
        (8, "", 1),
        (1, long_line, 1),
        (2, "", 1),
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "n_lines"), expected)
