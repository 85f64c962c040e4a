"""Exact deduplication by most-significant-digit radix partitioning, comparing bytes, not hashes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.support.workspace import Workspace
from basketlab.scaling.joins import salted_join

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8
MAX_DIGIT_BYTES = 2**20

DEDUP_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking the largest `doc_id` per text as kept.

    All rows start in one group. Each pass splits every group by the next radix digit (a byte range)
    and resolves rows that are now unique or whose text is exhausted. The digit width grows each
    pass: most texts differ within a few bytes, and long duplicates still need few passes. Groups
    are counted with partial aggregation, so even a skewed group holding a third of the corpus does
    not overload a task.

    Null text is treated as empty, and a null `doc_id` sorts lowest. Exactly one row is kept per
    text, even among fully identical rows. Texts are compared in full, and empty input yields empty
    output. Other columns are preserved, except that result columns replace any with the same name.
    """
    workspace = Workspace(docs.sparkSession, "exact-dedup")
    rows = docs.drop(*DEDUP_RESULT_COLUMNS).select(F.struct("*").alias("row"))
    unresolved = rows.withColumns(
        {"group": F.lit(0), "serial": F.lit(None).cast("long")}
    )
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    resolved_dfs = []
    offset = 0
    width = FIRST_DIGIT_BYTES
    while True:
        keyed = unresolved.withColumn("digit", F.substring(text, offset + 1, width))
        # Row IDs are assigned on the first write, so only later passes can break ties.
        is_exhausted = (F.length("digit") < width) & F.lit(offset > 0)
        branches = workspace.store(
            _find_shared_branches(keyed).withColumn("ended", is_exhausted)
        )
        # Never broadcast the branch table: it contains text and grows with the corpus.
        joined = salted_join(
            keyed, branches.frame.hint("merge"), ["group", "digit"], "left"
        )
        assigned = workspace.store(_assign_branches(joined)).frame
        resolved_dfs.append(
            assigned.where(F.isnull("group")).select("row.*", *DEDUP_RESULT_COLUMNS)
        )
        all_resolved = branches.frame.where(~F.col("ended")).isEmpty()
        workspace.discard(branches)
        if all_resolved:
            return reduce(DataFrame.union, resolved_dfs)
        unresolved = assigned.where(F.isnotnull("group")).select(
            "row", "group", "serial"
        )
        offset = offset + width
        width = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, with their original columns unchanged."""
    nested = docs.select("doc_id", "text", F.struct("*").alias("row"))
    text_cleared = nested.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduped = mark_exact_duplicates(text_cleared).where("kept")
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_shared_branches(keyed: DataFrame) -> DataFrame:
    """Find the `group, digit` keys shared by multiple rows and assign each a new group ID."""
    branches = keyed.groupBy("group", "digit").agg(
        F.count("*").alias("size"),
        F.max(F.struct("row.doc_id", "serial")).alias("last"),
    )
    return branches.where(F.col("size") > 1).withColumn(
        "branch", F.monotonically_increasing_id()
    )


def _assign_branches(joined: DataFrame) -> DataFrame:
    """Assign each row to its branch, or set its group to null to mark it as resolved."""
    is_unique = F.isnull("branch")
    return joined.select(
        "row",
        F.when(~F.col("ended"), F.col("branch")).alias("group"),
        F.monotonically_increasing_id().alias("serial"),
        F.when(is_unique, F.col("row.doc_id"))
        .otherwise(F.col("last.doc_id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("serial") == F.col("last.serial"))).alias("kept"),
    )
