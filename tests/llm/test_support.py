"""Tests for workspace tables, batching within tasks, and connected components."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlab.llm.support import graph
from basketlab.llm.support.tasks import map_groups, rebatch
from basketlab.llm.support.workspace import Workspace
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.storage import exists
from tests.brute_force import group_by_cluster
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import find_connected_components


@pytest.fixture
def work(spark):
    return Workspace(spark, "test")


def get_multi_node_components(component_by_node):
    return sorted(
        members
        for members in group_by_cluster(component_by_node).values()
        if len(members) > 1
    )


def test_workspace_tracks_table_sizes_and_deletes_only_its_own_tables(spark, work):
    wide = work.store(
        spark.range(3).select(F.repeat(F.col("id").cast("string"), 2**24).alias("x"))
    )
    narrow = work.store(spark.range(5))
    external = Workspace(spark, "test").store(spark.range(5))
    assert (wide.rows, wide.small, narrow.small) == (3, False, True)
    files = [table.frame.inputFiles()[0] for table in (wide, narrow, external)]
    work.discard(external)
    work.keep_only(narrow)
    assert [exists(spark, file) for file in files] == [False, True, True]


def test_rebatch_splits_and_merges_batches_by_size():
    texts = ["x" * length for length in (0, 10, 5000, 300, 300, 300, 300, 1)]
    batches = [
        pa.record_batch({"text": part}) for part in (texts[:1], texts[1:4], texts[4:])
    ]
    actual = [batch["text"].to_pylist() for batch in rebatch(batches, "text", 1000)]
    assert actual == [texts[:3], texts[3:6], texts[6:]]


def test_map_groups_keeps_groups_intact_across_batches(spark):
    def count_by_key(batch):
        return pa.RecordBatch.from_struct_array(batch["key"].value_counts())

    keys_df = spark.range(2000).select(F.floor(F.log2(F.col("id") + 1)).alias("key"))
    result_df = map_groups(keys_df, "key", count_by_key, "values long, counts long")
    assert_rows_equal(result_df, keys_df.groupBy("key").count().collect())


def test_finds_connected_components_of_chain_and_star_graphs(spark, work):
    edges = (
        [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 400)] + [(7, 7)]
    )
    edge_table = work.store(create_local_df(spark, edges, "a long, b long"))
    components = graph.merge_components(
        work, graph.singleton_components(edge_table.frame.toDF("node", "b")), edge_table
    )
    assert get_multi_node_components(dict(components.frame.collect())) == [
        list(range(61)),
        list(range(100, 400)),
    ]


def test_connect_buckets_limits_clique_comparisons_without_losing_edges(
    spark, work, either_size
):
    rng = Random(0)
    values = [0] * 600 + rng.sample(range(10, 1000), 100)
    rows = [(1, node, value) for node, value in enumerate(values)]
    members_df = create_local_df(spark, rows, "bucket long, node long, sketch long")
    comparison_counts = []

    def count_and_accept_pairs(pairs):
        comparison_counts.append(pairs.rows)
        return pairs.frame

    members_table = work.store(members_df)
    singletons = graph.singleton_components(members_df)
    components = graph.connect_buckets(
        work,
        members_table,
        singletons,
        lambda a, b: F.abs(a - b) <= 1,
        count_and_accept_pairs,
    )
    edges = [
        (a, b)
        for a, b in combinations(range(700), 2)
        if abs(values[a] - values[b]) <= 1
    ]
    assert get_multi_node_components(
        dict(components.frame.collect())
    ) == get_multi_node_components(find_connected_components(range(700), edges))
    assert sum(comparison_counts) < 20 * len(values)
