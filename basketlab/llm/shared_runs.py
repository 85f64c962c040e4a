"""Candidate generation for edit similarity, based on shared runs of characters (n-grams).

k edits leave k + 1 runs of a line intact, and each occurs at nearly the same position in the other
line. Lines are grouped into power-of-two length classes. Each class has a width that the longest
intact run reaches with high probability, and every substring of that width is hashed to a bucket.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.edit_similarity import max_edit_distance

# Tolerated probability that the maximum number of edits, placed at random, leaves no such run.
MAX_MISS_PROBABILITY = 0.01
MAX_RUN_WIDTH = 32
NUM_LENGTH_CLASSES = 31
NO_CHARACTER = -1


def run_width(length: int, similarity: float) -> int:
    """Return the run width that a line of at least `length` very likely shares with a similar one."""
    max_edits = math.ceil(length * (1 - similarity) - 1e-9)
    widths = range(min(length, MAX_RUN_WIDTH), 0, -1)
    return next(
        (
            width
            for width in widths
            if _miss_probability(length, max_edits, width) <= MAX_MISS_PROBABILITY
        ),
        1,
    )


def _miss_probability(length: int, num_edits: int, width: int) -> float:
    """Return P(no intact run reaches `width`) by inclusion-exclusion, or a bound if small enough."""

    def compute_term(num_runs: int) -> float:
        if num_runs * width > length - num_edits:
            return 0
        intact_probability = math.prod(
            (length - num_edits - i) / (length - i) for i in range(num_runs * width)
        )
        return math.comb(num_edits + 1, num_runs) * intact_probability

    bound = math.exp(-compute_term(1))
    return (
        bound
        if bound <= MAX_MISS_PROBABILITY
        else sum((-1) ** num_runs * compute_term(num_runs) for num_runs in range(25))
    )


def explode_length_classes(lines: DataFrame, similarity: float) -> DataFrame:
    """Explode each non-empty line into one row per length class, with its `level` and `width`.

    A pair is matched in the class of its longer line, so a line is also added to the classes of any
    longer lines it could match. `allowed` is the edit budget when this line is the longer of a pair.
    """
    widths = F.lit(
        [run_width(2**level, similarity) for level in range(NUM_LENGTH_CLASSES)]
    )
    length = F.col("length")

    def get_level(size: Column) -> Column:
        return F.least(F.length(F.bin(size)), F.lit(NUM_LENGTH_CLASSES)) - 1

    levels = F.sequence(get_level(length), get_level(F.ceil(length / similarity)))
    max_edits = max_edit_distance(length, length, similarity)
    exploded = lines.withColumn("allowed", max_edits).withColumn(
        "level", F.explode(levels)
    )
    return exploded.withColumn("width", widths[F.col("level")]).where(
        F.col("width") <= length
    )


def runs(classified_lines: DataFrame) -> DataFrame:
    """Explode `text` into n-grams with offset `place`, `bucket` and previous character code `before`."""
    position, width = F.col("place"), F.col("width")
    # UTF-32 uses four bytes per character, so substrings can be sliced without scanning the line.
    encoded = classified_lines.withColumn("wide", F.encode("text", "UTF-32"))
    exploded = encoded.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("length") - width))
    )
    bucket = F.xxhash64("level", F.substring("wide", 4 * position + 1, 4 * width))
    # CRC-32 is collision-free on four-byte inputs.
    prev_char = F.when(position > 0, F.crc32(F.substring("wide", 4 * position - 3, 4)))
    bucketed = exploded.withColumns(
        {"bucket": bucket, "before": prev_char.otherwise(NO_CHARACTER)}
    )
    return bucketed.drop("wide")


def build_run_sketches(runs: DataFrame, line_columns: list[str]) -> DataFrame:
    """Return `bucket, node, sketch`, with `line_columns` and the run's `first` and `last` offsets.

    The sketch's `before` is `NO_CHARACTER` unless all occurrences in the line follow the same character.
    """
    prev_char = F.when(F.min("before") == F.max("before"), F.min("before")).otherwise(
        NO_CHARACTER
    )
    positions = F.min("place").alias("first"), F.max("place").alias("last")
    sketch = F.struct(*line_columns, *positions, prev_char.alias("before"))
    return (
        runs.groupBy("bucket", "node", *line_columns)
        .agg(sketch.alias("sketch"))
        .drop(*line_columns)
    )


def may_start_match(a: Column, b: Column) -> Column:
    """Check whether a maximal match can start here. If not, the lines also match one offset earlier."""
    return (a["before"] != b["before"]) | (a["before"] == NO_CHARACTER)


def within_edit_budget(a: Column, b: Column) -> Column:
    """Check whether the edit budget covers the length differences before and after a shared run."""
    max_edits = F.greatest(a["allowed"], b["allowed"])
    length_diff = a["length"].cast("long") - b["length"]
    return (
        (F.abs(length_diff) <= max_edits)
        & (a["first"] - b["last"] <= F.shiftright(max_edits + length_diff, 1))
        & (b["first"] - a["last"] <= F.shiftright(max_edits - length_diff, 1))
    )
