"""Operators on a basket table with columns `id` (sort order), `key` (basket name) and `items`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import parse_line_key, parse_line_tokens
from basketlab.functions.values import nested_literal
from basketlab.scaling.joins import lookup_join, salted_join
from basketlab.scaling.limits import collect_rows, max_literals
from basketlab.scaling.storage import materialize


def head_baskets(baskets: DataFrame, n: int) -> DataFrame:
    """Return the first `n` baskets by `id`."""
    return baskets.orderBy("id").limit(n)


def latest_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets by `key`, keeping the earliest `id` and the latest `items`."""
    return baskets.groupBy("key").agg(
        F.min("id").alias("id"), F.max_by("items", "id").alias("items")
    )


def distinct_items(baskets: DataFrame) -> DataFrame:
    """Return the distinct items across all baskets as `entity`."""
    return baskets.select(F.explode_outer("items").alias("entity")).dropna().distinct()


def count_items(baskets: DataFrame, *group_cols: str) -> DataFrame:
    """Count baskets per item as `item, freq`. The null item holds the total basket count.

    Counts are computed per group of `group_cols`. Supports streaming DataFrames.
    """
    items_with_null = F.array_union(
        F.coalesce("items", F.array()), F.array(F.lit(None))
    )
    grouped = baskets.select(
        *group_cols, F.explode_outer(items_with_null).alias("item")
    ).groupBy(*group_cols, "item")
    return grouped.agg(F.count("*").alias("freq"))


def support_from_counts(counts: DataFrame) -> DataFrame:
    """Compute `item, freq, support` from the output of `count_items`."""
    total = counts.where(F.col("item").isNull()).agg(F.sum("freq")).scalar()
    return counts.where(F.col("item").isNotNull()).withColumn(
        "support", F.col("freq") / total
    )


def item_support(baskets: DataFrame) -> DataFrame:
    """Compute each item's count and fraction of baskets in one scan, as `item, freq, support`."""
    return support_from_counts(materialize(count_items(baskets)))


def restrict_entities(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the rows whose `entity` is in `candidates`."""
    return lookup_join(df, candidates.select("entity"), ["entity"], "left_semi")


def restrict_items(
    baskets: DataFrame, candidates: DataFrame, output_col: str = "items"
) -> DataFrame:
    """Set `output_col` to each basket's items that are candidates, preserving order and duplicates.

    Uses an inline array filter for a small candidate list and a join for a large one.
    """
    allowed = candidates.select("entity")
    collected_rows = collect_rows(allowed, max_literals(baskets.sparkSession))
    if collected_rows is None:
        return _replace_by_join(
            baskets, allowed.distinct().select("entity", "entity"), output_col
        )
    names = [name for (name,) in collected_rows]
    filtered_items = F.filter("items", lambda item: item.isin(names))
    return baskets.withColumn(output_col, F.coalesce(filtered_items, F.array()))


def relabel_items(baskets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace each item with its cluster from `entity, cluster`, dropping unassigned items.

    Like `restrict_items`, this inlines a small lookup as literals and uses a join for a large one.
    """
    labels = assignments.select("entity", "cluster").dropna()
    collected_rows = collect_rows(labels, max_literals(baskets.sparkSession))
    if collected_rows is None:
        return _replace_by_join(baskets, labels, "items")
    entries = [
        {"entity": entity, "cluster": cluster} for entity, cluster in collected_rows
    ]
    cluster_map = F.map_from_entries(
        nested_literal(entries, f"array<{labels.schema.simpleString()}>")
    )
    clusters = F.transform("items", lambda item: F.try_element_at(cluster_map, item))
    return baskets.withColumn("items", F.coalesce(F.array_compact(clusters), F.array()))


def _replace_by_join(
    baskets: DataFrame, replacements: DataFrame, output_col: str
) -> DataFrame:
    indexed = materialize(baskets.withColumn("_row", F.monotonically_increasing_id()))
    exploded = indexed.select("_row", F.posexplode("items").alias("place", "old"))
    replaced = (
        lookup_join(exploded, replacements.toDF("old", "new"), ["old"])
        .groupBy("_row")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "new")))["new"].alias("_new")
        )
    )
    rejoined = indexed.join(replaced, "_row", "left")
    return rejoined.withColumn(output_col, F.coalesce("_new", F.array())).drop(
        "_row", "_new"
    )


def validate_lines(lines: DataFrame, valid_items: DataFrame) -> DataFrame:
    """Check basket lines for problems that would fail downstream jobs or distort their results.

    Return `id, line, problems`, where `problems` is empty for a valid line. `valid_items` lists the
    allowed items as `entity`.
    """
    parsed = lines.select(
        "id",
        "line",
        parse_line_key("line").alias("key"),
        parse_line_tokens("line").alias("tokens"),
    )
    baskets = parsed.withColumn("items", F.array_remove("tokens", ""))
    duplicate_keys = (
        baskets.where(F.col("key") != "")
        .groupBy("key")
        .agg(F.max("id").alias("last_id"), F.count("*").alias("lines"))
        .where(F.col("lines") > 1)
    )
    enriched = restrict_items(
        salted_join(baskets, duplicate_keys, ["key"], "left"), valid_items, "known"
    )
    failures = (
        F.when(condition, name) for name, condition in _line_validation_checks().items()
    )
    problems = F.when(F.col("line") == "", F.array(F.lit("blank_line"))).otherwise(
        F.array_compact(F.array(*failures))
    )
    return enriched.select("id", "line", problems.alias("problems"))


def _line_validation_checks() -> dict[str, Column]:
    item_count = F.size("items")
    return {
        "no_plant": F.col("key") == "",
        "no_states": item_count == 0,
        "empty_token": item_count < F.size("tokens"),
        "repeated_state": F.size(F.array_distinct("items")) < item_count,
        "unknown_state": F.size("known") < item_count,
        "superseded": F.col("id") < F.col("last_id"),
    }
