"""Tests for reading and writing basket text files."""

import pytest

from basketlab import (
    head_baskets,
    index_baskets,
    ordered_baskets,
    read_baskets,
    write_lines,
)
from basketlab.scaling.limits import create_local_df, session_settings
from basketlab.sources.text import read_first_baskets, write_ordered_text
from tests.helpers import assert_rows_equal, read_text_lines


def test_blank_lines_are_indexed_and_empty_tokens_are_dropped(spark, tmp_path):
    (tmp_path / "baskets").write_bytes(b"p,a,,b,a,\r\n\r\n q ")
    expected = [(0, "p", ["a", "b", "a"]), (1, "", []), (2, " q ", [])]
    assert_rows_equal(index_baskets(spark, str(tmp_path)), expected)


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    # This synthetic line is deliberately not valid UTF-8.
    (tmp_path / "baskets").write_bytes("alo\xeb,\xeb,s1".encode("latin-1"))
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert_rows_equal(
        read_baskets(spark, str(tmp_path)),
        [(f"alo{replacement_char}", [replacement_char, "s1"])],
    )


@pytest.mark.parametrize("sep", ["|", ".", "\t", "::"])
def test_separators_are_matched_literally(spark, tmp_path, sep):
    (tmp_path / "baskets").write_text(sep.join(["p,q", "a", "", "b"]))
    assert_rows_equal(read_baskets(spark, str(tmp_path), sep), [("p,q", ["a", "b"])])


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    for name, numbers in {
        "a": range(50),
        "b": range(0),
        "c d": range(50, 3000),
    }.items():
        (tmp_path / name).write_text("".join(f"{number},x\n" for number in numbers))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        indexed_df = index_baskets(spark, str(tmp_path))
        ordered_rows = ordered_baskets(spark, str(tmp_path)).orderBy("id").collect()
    assert_rows_equal(
        indexed_df, [(number, str(number), ["x"]) for number in range(3000)]
    )
    assert [int(row["key"]) for row in ordered_rows] == list(range(3000))
    assert [row["id"] for row in head_baskets(indexed_df, 3).collect()] == [0, 1, 2]


def test_files_across_directories_are_read_in_path_order(spark, tmp_path):
    for number, name in enumerate(["a/z", "a/z 1", "b/y"]):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{number}\n")
    for path, num_lines in [("*", 3), ("a", 2)]:
        indexed_df = index_baskets(spark, f"{tmp_path}/{path}")
        assert_rows_equal(
            indexed_df, [(number, str(number), []) for number in range(num_lines)]
        )


def test_read_first_baskets_is_consistent_across_sizes(spark, tmp_path, either_size):
    for name, numbers in {
        "a": range(2),
        "b": range(0),
        "c [d] 5%": range(2, 3000),
    }.items():
        (tmp_path / name).write_text("".join(f"{number},x\n" for number in numbers))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        for n in (0, 1000, 5000):
            expected = [(number, str(number), ["x"]) for number in range(min(n, 3000))]
            assert_rows_equal(read_first_baskets(spark, str(tmp_path), n), expected)


def test_read_first_baskets_does_not_open_files_beyond_limit(spark, tmp_path):
    (tmp_path / "a").write_text("p,x\nq,y\n")
    # This deliberately invalid gzip file would fail any scan that opens it.
    (tmp_path / "b.gz").write_text("not compressed")
    assert_rows_equal(
        read_first_baskets(spark, str(tmp_path), 2), [(0, "p", ["x"]), (1, "q", ["y"])]
    )


@pytest.mark.parametrize("files", [1, 5])
def test_lines_round_trip_regardless_of_file_count(spark, tmp_path, files):
    # Most of these synthetic keys start with a byte order mark (BOM), which readers strip from the start of a file.
    keys = [
        "\N{BYTE ORDER MARK}" * (number % 3) + "k" * (number % 2)
        for number in range(1, 30)
    ]
    lines_df = create_local_df(
        spark, list(enumerate(keys))[::-1], "pos long, line string"
    )
    write_ordered_text(lines_df, "pos", f"{tmp_path}/text", files)
    assert_rows_equal(
        index_baskets(spark, f"{tmp_path}/text").drop("items"), enumerate(keys)
    )


def test_report_layout(spark, tmp_path):
    schema = "id long, key string, items array<string>, counts array<int>, share double, ok boolean"
    rows = [
        (0, "a\r\nb", ["x", None, ""], [1, 2], 0.75, True),
        (None, None, [], None, None, False),
    ]
    write_lines(create_local_df(spark, rows, schema), f"{tmp_path}/text")
    assert read_text_lines(tmp_path / "text") == [
        "0,a  b,['x', None, ''],[1, 2],0.75,True",
        "None,None,[],None,None,False",
    ]


def test_empty_dataframe_writes_no_lines(spark, trees, tmp_path):
    write_lines(trees.limit(0), f"{tmp_path}/text")
    assert read_text_lines(tmp_path / "text") == []
    assert_rows_equal(index_baskets(spark, f"{tmp_path}/text"), [])
