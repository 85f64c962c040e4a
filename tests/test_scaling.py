"""Tests for size limits, salted joins, row indexing and physical query plans."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from basketlab.operators.clustering import summary
from basketlab.scaling import limits
from basketlab.scaling.joins import (
    lookup_join,
    salted_join,
    self_cross_join,
    stored_join,
)
from basketlab.scaling.limits import MAX_LOCAL_ROWS, collect_bounded, session_settings
from basketlab.scaling.ordering import add_row_index, split_by_range, top_per_group
from basketlab.scaling.storage import new_scratch_path
from basketlab.sources import flora
from tests.helpers import assert_rows_equal

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    return spark.range(90_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(20).select((F.col("id") % 10).cast("int").alias("key"))
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )


def test_salting_spreads_hot_and_null_keys(spark, skewed):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(
            skewed, spark.range(90_000).toDF("key"), ["key"], "left"
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 90_000 / 5


def test_lookup_join_broadcasts_only_within_row_limit(spark, skewed, capsys):
    lookup_df = spark.range(10).toDF("key")
    for limit, is_broadcast in [(10, True), (9, False)]:
        with session_settings(spark, FORCE_SHUFFLE_CONF | {MAX_LOCAL_ROWS: limit}):
            assert (collect_bounded(lookup_df) is not None) == is_broadcast
            plan = get_query_plan(lookup_join(skewed, lookup_df, ["key"]), capsys)
            assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the size in bytes of every Arrow table collected to the driver."""
    df_class, sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


@pytest.mark.parametrize("join", [lookup_join, stored_join])
def test_very_wide_rows_are_joined_without_broadcast_or_collect(
    spark, fetched, capsys, join
):
    wide_df = spark.range(3).selectExpr(
        "id", "array(map(1, repeat(string(id), 12000000))) AS notes"
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = join(spark.range(100), wide_df, ["id"])
        assert (
            "Broadcast" not in get_query_plan(joined_df, capsys)
            and joined_df.count() == 3
        )
    assert not fetched


def test_collect_bounded_checks_byte_limit_before_collecting(
    spark, fetched, monkeypatch
):
    monkeypatch.setattr(limits, "MAX_LOCAL_BYTES", 250_000)
    wide_df = spark.range(3).selectExpr("repeat(string(id), 100000) AS note")
    assert collect_bounded(wide_df, 10) is None and sum(fetched) < 1000
    assert collect_bounded(wide_df.where("id > 0"), 10).nbytes > 200_000


def test_add_row_index_avoids_single_partition(spark, capsys):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        indexed_df = add_row_index(spark.range(0, -3000, -3), "id", "number")
        assert "SinglePartition" not in get_query_plan(indexed_df, capsys)
        assert_rows_equal(indexed_df, zip(range(-2997, 1, 3), range(1000)))


def test_add_row_index_when_partition_counts_exceed_collect_limit(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF | {MAX_LOCAL_ROWS: 3}):
        indexed_df = add_row_index(spark.range(0, -3000, -3), "id", "number")
        assert_rows_equal(indexed_df, zip(range(-2997, 1, 3), range(1000)))


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "Partial" in get_query_plan(top_per_group(skewed, "key", 3, "id"), capsys)


def test_self_cross_join_returns_all_off_diagonal_pairs(spark):
    pairs = self_cross_join(spark.range(3), "id")
    assert_rows_equal(pairs, [(a, b) for a in range(3) for b in range(3) if a != b])


def test_split_by_range_preserves_row_count(skewed):
    splits = split_by_range(skewed, "key", 4)
    assert sum(split.count() for split in splits) == 90_000


def test_partition_summaries_are_merged_by_tree_reduce(spark, monkeypatch):
    monkeypatch.setattr(summary, "FAN_IN", 2)
    points = spark.range(0, 3000, 1, 5).select(
        F.array(F.col("id") % 3 * 1.0).alias("vector")
    )
    result = summary.summarise_points(points, size=5, seed=0)
    assert sorted(zip(result.means[:, 0], result.weights)) == [
        (0, 1000),
        (1, 1000),
        (2, 1000),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward, capsys):
    baskets = flora.survey_baskets(spark, awkward.folder, where=F.col("state") == "s01")
    plan = get_query_plan(baskets.select("items"), capsys)
    assert "EqualTo(state,s01)" in plan and "received_at" not in plan


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(conf={})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "job")
