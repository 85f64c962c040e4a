"""Tests that the Feistel shuffle is a permutation and shards are balanced, contiguous and deterministic."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlab.llm import assign_shards, queries, write_shards
from basketlab.llm.sharding import permute_index
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    generate_edge_case_documents,
    create_documents_df,
    with_conflicting_columns,
)


def places(spark, num_rows, seed=0, first=0):
    positions_df = spark.range(first, num_rows).select(
        permute_index(F.col("id"), num_rows, seed)
    )
    return [position for (position,) in positions_df.collect()]


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 16, 17, 1025])
def test_shuffle_is_a_permutation(spark, rows):
    assert sorted(places(spark, rows)) == list(range(rows))


def test_shuffle_is_uncorrelated_with_input_order_and_across_seeds(spark):
    correlations = np.corrcoef(
        [range(2000), places(spark, 2000), places(spark, 2000, seed=1)]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.1


def test_indices_beyond_32_bits_stay_in_range(spark):
    num_rows = 10**13 + 7
    positions = places(spark, num_rows, first=num_rows - 500)
    assert (
        len(set(positions)) == 500
        and 0 <= min(positions) < num_rows / 10 < max(positions) < num_rows
    )


def test_manifest_fills_forty_shards_evenly(spark, docs, folder):
    rows = queries.shard_manifest(spark, folder).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 16, crc32(data), "rows", None) for doc_id, data in encoded
    ]
    assert sorted((*row[:4], row["grown_shard"]) for row in rows) == sorted(expected)
    assert sorted(row["slot"] * 40 + row["shard"] for row in rows) == list(
        range(len(docs))
    )


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        assign_shards(
            with_conflicting_columns(
                create_documents_df(spark, generate_edge_case_documents(), n)
            ),
            3,
        )
        for n in (1, 4)
    )
    assert_rows_equal(single_partition_df, multi_partition_df.collect())
    assert_rows_equal(
        single_partition_df.select("slot", "shard"),
        [divmod(position, 3) for position in range(7)],
    )


def test_writes_shard_rows_in_slot_order(spark, docs, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, docs), 2), f"{tmp_path}/shards"
    )
    shards = [
        pq.read_table(f"{tmp_path}/shards/shard={n}").to_pylist() for n in range(2)
    ]
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows))) for rows in shards
    )
    assert sorted(
        (row["doc_id"], row["text"]) for rows in shards for row in rows
    ) == sorted(docs)
