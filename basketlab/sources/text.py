"""Basket file I/O: one `key,item,item,...` line per basket, with no header and no quoting.

A path may be a file, a directory or a glob. Multiple files are concatenated in path order.
"""

import re
from itertools import pairwise
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import parse_line_items, parse_line_key
from basketlab.functions.report import format_report_line
from basketlab.scaling.limits import MAX_LOCAL_BYTES, create_local_df, max_local_rows
from basketlab.scaling.ordering import add_row_index_by_run

LINE_SCHEMA = "value string"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
GLOB_CHARACTER = r"[\\*?\[\]{}]"
# Part files are numbered with five digits; beyond that their names no longer sort in order.
MAX_ORDERED_FILES = 100_000


def parse_baskets(lines: DataFrame, column: str = "value", sep: str = ",") -> DataFrame:
    """Replace a text column with its parsed `key` and `items`. Blank lines yield empty baskets."""
    if not sep:
        raise ValueError("the separator must not be empty")
    parsed_cols = {
        "key": parse_line_key(column, sep),
        "items": parse_line_items(column, sep),
    }
    return lines.withColumns(parsed_cols).drop(column)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into a `value` column, one row per line."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def read_baskets(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read baskets as `key, items`, for jobs that do not depend on line order."""
    return parse_baskets(read_text(spark, path), sep=sep)


def ordered_baskets(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read `id, key, items` in one lazy scan, where `id` is a struct that sorts in line order."""
    lines = read_text(spark, path)
    row_id = F.monotonically_increasing_id().alias("serial")
    keyed_lines = lines.select(
        F.struct(*_split_sort_keys(lines), row_id).alias("id"), "value"
    )
    return parse_baskets(keyed_lines, sep=sep)


def index_baskets(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read `id, key, items`, where `id` is the zero-based line index across all files."""
    lines = read_text(spark, path)
    indexed = add_row_index_by_run(
        lines.select(*_split_sort_keys(lines), "value"), ["file", "offset"], "id"
    )
    return parse_baskets(indexed, sep=sep)


def read_first_baskets(
    spark: SparkSession, path: str, n: int, sep: str = ","
) -> DataFrame:
    """Return the first `n` rows of `index_baskets`, reading files in path order as needed.

    Falls back to indexing the entire input if the lines exceed the driver's row or byte limit.
    """
    lines = _read_first_lines(spark, path, n) if n <= max_local_rows(spark) else None
    if lines is None:
        return index_baskets(spark, path, sep).where(F.col("id") < n)
    indexed = create_local_df(spark, list(enumerate(lines)), f"id long, {LINE_SCHEMA}")
    return parse_baskets(indexed.coalesce(1), sep=sep)


def _read_first_lines(spark: SparkSession, path: str, n: int) -> list[str] | None:
    """Collect the first `n` lines, or return None if any exceeds the per-line byte limit."""
    within_limit = F.octet_length("value") <= MAX_LOCAL_BYTES // max(n, 1)
    lines = []
    for file in sorted(read_text(spark, path).inputFiles()):
        if len(lines) >= n:
            break
        file_df = read_text(spark, re.sub(GLOB_CHARACTER, r"\\\g<0>", unquote(file)))
        # `take` scans the splits of a single file in order and stops once it has enough rows.
        rows = file_df.select(F.when(within_limit, F.make_valid_utf8("value"))).take(
            n - len(lines)
        )
        lines += [line for (line,) in rows]
    return None if None in lines else lines


def _split_sort_keys(lines: DataFrame) -> tuple[Column, Column]:
    """Return the `file, offset` columns that sort input splits in read order.

    If all files share a directory, `file` is shortened to the substring that distinguishes them.
    """
    paths = sorted(lines.inputFiles())
    file_key = F.col("_metadata.file_path")
    if len({path.rpartition("/")[0] for path in paths}) == 1:
        names = [path.rpartition("/")[2] for path in paths]
        prefix_lens = [len(commonprefix(pair)) for pair in pairwise(names)] or [0]
        file_key = F.substring(
            "_metadata.file_name",
            min(prefix_lens) + 1,
            max(prefix_lens) - min(prefix_lens) + 1,
        )
    return file_key.alias("file"), F.col("_metadata.file_block_start").alias("offset")


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single text column so that it round-trips through `read_text`.

    Readers strip a byte order mark (BOM) at the start of a file, so an extra BOM is prepended if
    a file's first line starts with one.
    """
    line = lines[0]
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    bom_prefix = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    escaped = lines.select(F.concat_ws("", bom_prefix, line))
    escaped.write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def write_ordered_text(
    lines: DataFrame, order_col: str, path: str, num_files: int
) -> None:
    """Write the text column sorted by `order_col`, so that file path order matches line order."""
    partitioned = lines.repartitionByRange(min(num_files, MAX_ORDERED_FILES), order_col)
    write_text(partitioned.sortWithinPartitions(order_col).drop(order_col), path)


def write_lines(df: DataFrame, path: str) -> None:
    """Write a DataFrame as text in the report format, one line per row."""
    write_text(df.select(format_report_line(df)), path)
