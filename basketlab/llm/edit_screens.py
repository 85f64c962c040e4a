"""Cheap prefilters that keep every similar pair of lines and prune most other pairs.

Each uses a lower bound on edit distance, avoiding the full computation with no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.edit_similarity import max_edit_distance

CHAR_COUNT_COLUMNS = [f"tally_{word}" for word in range(4)]
# A count is encoded as the 8 bits at that offset, so consecutive counts differ in exactly one bit.
ONE_BIT_STEPS = 0x00FF_00FF
# Use the widest segments for which the allowed edits destroy at most this fraction of them.
DESTROYED_BIGRAM_FRACTION = 0.8
MAX_SEGMENT_WIDTH = 8
BIGRAM_BUCKETS = 1024
UTF8_LEADING_BYTES_PATTERN = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"


def tallies(lines: DataFrame) -> DataFrame:
    """Return `node` and `CHAR_COUNT_COLUMNS` for `node, text` rows with 1 to 255 characters.

    Characters are assigned to 32 buckets by code point, and each count is encoded in one byte.
    """
    characters = lines.select("node", F.explode(F.split("text", "")).alias("character"))
    buckets = characters.select(
        "node", F.ascii("character").bitwiseAND(31).alias("kind")
    )
    counts = (
        F.expr(
            f"sum(if(kind >> 2 = {half_word}, 1L << ((kind & 3) << 3), 0)) AS counts_{half_word}"
        )
        for half_word in range(8)
    )

    def encode_count(bucket: int) -> str:
        count = f"int(counts_{bucket // 4} >> {bucket % 4 * 8} & 15)"
        return f"({ONE_BIT_STEPS}L >> {count} & 255) << {bucket % 8 * 8}"

    packed = (
        " | ".join(map(encode_count, range(start, start + 8)))
        for start in range(0, 32, 8)
    )
    return (
        buckets.groupBy("node")
        .agg(*counts)
        .selectExpr("node", *packed)
        .toDF("node", *CHAR_COUNT_COLUMNS)
    )


def passes_char_count_filter(a: Column, b: Column) -> Column:
    """Check that two lines' `CHAR_COUNT_COLUMNS` and `length` are within the `allowed` edits.

    A substitution changes two counts by one. An insertion or deletion changes one count and the
    length.
    """
    hamming_distance = sum(
        F.bit_count(a[name].bitwiseXOR(b[name])) for name in CHAR_COUNT_COLUMNS
    )
    max_edits = F.greatest(a["allowed"], b["allowed"])
    return hamming_distance + F.abs(a["length"] - b["length"]) <= 2 * max_edits


def last_bytes(text: Column) -> Column:
    """Return the last UTF-8 byte of each character, allowing constant-time indexing."""
    latin1_text = F.decode(text.cast("binary"), "ISO-8859-1")
    return F.encode(
        F.regexp_replace(latin1_text, UTF8_LEADING_BYTES_PATTERN, ""), "ISO-8859-1"
    )


def with_enough_pieces(similarity: float, pairs: DataFrame) -> DataFrame:
    """Return the candidate pairs `a, b` that share enough segments to possibly be similar.

    `text_a` and `text_b` hold the `last_bytes` of each line. The longer line is split into n
    segments. An edit destroys at most one, so after k edits at least n - k occur near the same
    position in the other line. This still holds when a segment's shift is bounded by the number of
    segments before it, and likewise from the end (based on Li, Deng, Wang and Feng, 2011). Pairs
    with a null text have no segments and always pass.
    """
    width = max(
        int(
            DESTROYED_BIGRAM_FRACTION
            / max(1 - similarity, DESTROYED_BIGRAM_FRACTION / MAX_SEGMENT_WIDTH)
            + 1e-9
        ),
        1,
    )
    a, b = F.col("text_a"), F.col("text_b")
    length = F.greatest(F.length(a), F.length(b))
    max_edits = max_edit_distance(F.length(a), F.length(b), similarity)
    segmented = pairs.withColumns(
        {
            "longer": F.when(F.length(a) == length, a).otherwise(b),
            "shorter": F.when(F.length(a) == length, b).otherwise(a),
            "pieces": F.when(a.isNull() | b.isNull(), 0).otherwise(
                (length / width).cast("int")
            ),
            "excess": F.abs(F.length(a) - F.length(b)),
        }
    )
    segment, num_segments, length_diff, slack = map(
        F.col, ("piece", "pieces", "excess", "slack")
    )
    min_matches = F.coalesce(num_segments - max_edits, F.lit(0))
    bounded = segmented.withColumns(
        {"needed": min_matches, "slack": F.shiftright(max_edits - length_diff, 1)}
    )
    lookback = F.least(
        length_diff + slack, segment, num_segments - 1 - segment + length_diff
    )
    lookahead = F.least(slack, segment, num_segments - 1 - segment - length_diff)
    window = F.substring(
        "shorter", segment * width + 1 - lookback, lookback + width + lookahead
    )
    is_match = F.contains(window, F.substring("longer", segment * width + 1, width))
    # A sentinel row after the last segment retains pairs that require no matches.
    exploded = bounded.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_segments))
    )
    match_counts = (
        exploded.where((segment == num_segments) | is_match)
        .groupBy("a", "b", "needed")
        .count()
    )
    return match_counts.where(F.col("count") > F.col("needed")).select("a", "b")


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Count the hashed bigrams of each `node, text` row and return `node, bigrams`.

    `bigrams` is a struct of the line's `length` and its `counts` per hash bucket. Texts must be
    non-empty. A bigram starts at every character, so the last one has a single character.
    """
    utf32 = lines.select("node", F.encode("text", "UTF-32").alias("wide"))
    starts = F.sequence(F.lit(1), F.length("wide"), F.lit(4))
    bucket = F.pmod(
        F.hash(F.substring("wide", F.col("start"), 8)), F.lit(BIGRAM_BUCKETS)
    )
    bucket_counts = (
        utf32.withColumn("start", F.explode(starts))
        .groupBy("node", bucket.alias("kind"))
        .count()
    )
    counts = F.map_from_entries(F.collect_list(F.struct("kind", "count"))).alias(
        "counts"
    )
    bigrams = F.struct(F.sum("count").alias("length"), counts)
    return bucket_counts.groupBy("node").agg(bigrams.alias("bigrams"))


def passes_bigram_filter(a: Column, b: Column, similarity: float) -> Column:
    """Check that two `bigram_counts` are within the allowed edits. Pairs with a null always pass.

    Each edit destroys at most two bigrams of the longer line; the rest must occur in the other.
    """

    def count_shared(_: Column, count_a: Column, count_b: Column) -> Column:
        return F.least(F.coalesce(count_a, F.lit(0)), F.coalesce(count_b, F.lit(0)))

    shared = F.map_values(F.map_zip_with(a["counts"], b["counts"], count_shared))
    num_unmatched = F.aggregate(
        shared, F.greatest(a["length"], b["length"]), lambda acc, n: acc - n
    )
    max_edits = max_edit_distance(a["length"], b["length"], similarity)
    return F.coalesce(num_unmatched <= 2 * max_edits, F.lit(True))
