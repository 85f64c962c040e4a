"""Tests for restarts, batch replays and late data in the streaming jobs and their tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketlab.operators.mining.itemsets import Threshold
from basketlab.scaling.limits import create_local_df
from basketlab.sources.batch_table import BatchTable
from basketlab.sources.month_table import MonthPartitionedTable
from basketlab.streaming.baskets import BasketUpserts, IncidencePairs, OutingBaskets
from basketlab.streaming.clusters import OnlineKMeans
from basketlab.streaming.patterns import ItemSupport, MonthlyPairs, RecentItemsets
from tests.brute_force import count_frequent_itemsets
from tests.helpers import assert_rows_equal, create_single_column_df

BASE_TIME = datetime(2024, 5, 1, 12)


def offset_timestamp(**offset):
    return BASE_TIME + timedelta(**offset)


def process_batches(job, *batches):
    """Append each batch of rows to the input directory and process it in a separate job run."""
    for rows in batches:
        create_local_df(job.spark, rows, job.schema).write.parquet(
            f"{job.folder}/in", mode="append"
        )
        job.start(f"{job.folder}/in").awaitTermination()


def crash_before_commit(job, rows):
    """Simulate a failure after the batch is written but before Spark commits it."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("made-up failure")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        process_batches(job, rows)


def test_batch_table_compacts_and_ignores_replays_and_partial_writes(spark, tmp_path):
    def sum_values(df):
        return df.agg(F.sum("n").alias("n"))

    table = BatchTable(
        spark, str(tmp_path), "n long", merge=sum_values, compact_every=2
    )
    assert_rows_equal(table.read(), [])
    for batch_id, n in [(0, 1), (1, 10), (1, 10), (2, 100), (0, 1)]:
        table.apply(batch_id, create_single_column_df(spark, [n], "n long"))
    # Simulate a crash partway through writing batch 3.
    (tmp_path / "batch-3/version-1").mkdir(parents=True)
    (tmp_path / "batch-3/version-1/part-00000.parquet").write_text("torn")
    assert_rows_equal(table.read(), [(111,)])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/snapshot-1/version-1"), [(11,)])
    table.apply(3, create_single_column_df(spark, [1000], "n long"))
    assert_rows_equal(table.read(), [(1111,)])


def test_item_support_uses_final_basket_count(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text("p,early,both\n")
    (tmp_path / "in" / "b").write_text("q,both,both\n\nr\n")
    job = ItemSupport(spark, f"{tmp_path}/job")
    query = job.start(f"{tmp_path}/in", every="0 seconds", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    assert_rows_equal(job.result(), [("early", 1, 0.25), ("both", 2, 0.5)])


def test_sightings_are_counted_exactly_once_after_crash(spark, tmp_path):
    first, second, third = (
        (n, "oak", "s1", 1, offset_timestamp(days=n), BASE_TIME) for n in range(3)
    )
    process_batches(IncidencePairs(spark, str(tmp_path)), [first])
    crash_before_commit(IncidencePairs(spark, str(tmp_path)), [first, second])
    restarted_job = IncidencePairs(spark, str(tmp_path))
    process_batches(restarted_job, [second, third])
    assert_rows_equal(
        restarted_job.result(), [("s1", "oak", 3, BASE_TIME, offset_timestamp(days=2))]
    )


def test_replayed_batch_updates_model_only_once(spark, tmp_path):
    low_point, high_point = (
        (n, None, None, [float(n)] * 12, BASE_TIME) for n in (0, 9)
    )
    crash_before_commit(OnlineKMeans(spark, str(tmp_path), k=1), [low_point])
    restarted_job = OnlineKMeans(spark, str(tmp_path), k=1)
    process_batches(restarted_job, [high_point])
    assert_rows_equal(restarted_job.result(), [(0, 2, [4.5] * 12)])


def test_stale_upsert_does_not_restore_deleted_key(spark, tmp_path):
    job = BasketUpserts(spark, str(tmp_path))
    invalid_op_row = (3, "oak", "PUT", [], offset_timestamp(days=2), BASE_TIME)
    process_batches(
        job, [(2, "oak", "delete", None, offset_timestamp(days=1), BASE_TIME)]
    )
    job.versions.compact()
    process_batches(
        job, [(1, "oak", "put", ["s1"], BASE_TIME, BASE_TIME), invalid_op_row]
    )
    assert_rows_equal(
        job.result().select("key", "op", "revision_id"), [("oak", "delete", 2)]
    )
    assert_rows_equal(job.quarantine.read(), [invalid_op_row])


def test_late_sighting_merges_two_sessions(spark, tmp_path):
    job = OutingBaskets(spark, str(tmp_path), timedelta(minutes=30))
    start, middle, end = (
        (n, "oak", "s1", 7, offset_timestamp(minutes=30 * n), BASE_TIME)
        for n in range(3)
    )
    process_batches(job, [start, end])
    assert job.result().count() == 2
    process_batches(job, [middle])
    assert_rows_equal(
        job.result(), [(7, BASE_TIME, offset_timestamp(hours=1), 3, ["oak"])]
    )


def test_itemsets_expire_when_month_leaves_window(spark, tmp_path, either_size):
    job = RecentItemsets(spark, str(tmp_path), Threshold(0.1), months=2)
    process_batches(
        job,
        [
            (1, "s1", ["old"], BASE_TIME, BASE_TIME),
            (2, "s1", ["kept"], offset_timestamp(days=31), BASE_TIME),
        ],
    )
    assert_rows_equal(job.result(), [(["old"], 1), (["kept"], 1)])
    process_batches(job, [(3, "s1", ["kept"], offset_timestamp(days=61), BASE_TIME)])
    assert_rows_equal(job.result(), [(["kept"], 2)])


def test_pair_is_dropped_when_monthly_support_falls_below_threshold(spark, tmp_path):
    job = MonthlyPairs(spark, str(tmp_path), Threshold(0.6), lateness=timedelta(days=1))
    too_late_row = (3, "s1", ["a", "b"], BASE_TIME, offset_timestamp(days=2))
    process_batches(job, [(1, "s1", ["b", "a"], BASE_TIME, BASE_TIME)], [too_late_row])
    assert_rows_equal(
        job.result().select("month", "items", "freq"), [("2024-05", ["a", "b"], 1)]
    )
    process_batches(job, [(2, "s1", ["a"], BASE_TIME, offset_timestamp(days=1))])
    assert_rows_equal(job.result(), [])
    assert_rows_equal(job.set_aside.read(), [too_late_row])


def surveys(first_id, days, *baskets):
    """Build survey rows from basket strings, with one character per plant.

    Event time and arrival time are both `days` days after BASE_TIME.
    """
    timestamp = offset_timestamp(days=days)
    return [
        (survey_id, "s1", list(plants), timestamp, timestamp)
        for survey_id, plants in enumerate(baskets, first_id)
    ]


def corrupt_stored_baskets(job_dir):
    """Corrupt the existing basket files so that any later read of them fails."""
    files = list((job_dir / "baskets").rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("spoiled")


def test_month_table_compacts_only_partitions_at_threshold_and_ignores_replays(
    spark, tmp_path
):
    table = MonthPartitionedTable(
        spark, str(tmp_path), "month int, n int", compact_at=2
    )
    for batch_id, rows in [
        (0, [(-1, 1), (5, 2)]),
        (1, [(5, 3)]),
        (1, [(5, 3)]),
        (2, []),
    ]:
        table.append(batch_id, create_local_df(spark, rows, table.schema))
    assert_rows_equal(table.read(), [(-1, 1), (5, 2), (5, 3)])
    assert [path.name for path in tmp_path.glob("*/*/compacted/part=*")] == ["part=5"]
    table.replace(3, create_local_df(spark, [(5, 9)], table.schema))
    assert_rows_equal(table.read(), [(-1, 1), (5, 9)])
    assert_rows_equal(table.read([5, 6], before=3), [(5, 2), (5, 3)])


def test_stored_baskets_are_rescanned_only_for_new_candidates(spark, tmp_path):
    def create_job():
        return RecentItemsets(spark, str(tmp_path), Threshold(0, count=2), months=12)

    def assert_counts(*batches):
        expected_counts = count_frequent_itemsets(
            [row[2] for rows in batches for row in rows], 2
        )
        assert_rows_equal(
            create_job().result(),
            [(list(items), freq) for items, freq in expected_counts.items()],
        )

    first_batch = surveys(0, 0, "abcd", "abc")
    second_batch = surveys(2, 31, "abd", "ac")
    process_batches(create_job(), first_batch)
    crash_before_commit(create_job(), second_batch)
    process_batches(create_job(), [])
    assert_counts(first_batch, second_batch)
    corrupt_stored_baskets(tmp_path)
    third_batch = surveys(4, 31, "abcx", "bd")
    process_batches(create_job(), third_batch)
    assert_counts(first_batch, second_batch, third_batch)


def test_late_survey_updates_monthly_counts_without_rescan(spark, tmp_path):
    job = MonthlyPairs(
        spark, str(tmp_path), Threshold(0, count=2), lateness=timedelta(days=1)
    )
    process_batches(job, surveys(0, 0, "ab", "a", "b") + surveys(3, 31, "cd", "cd"))
    corrupt_stored_baskets(tmp_path)
    process_batches(job, surveys(5, 0, "abx"))
    assert_rows_equal(
        job.result(), [("2024-05", ["a", "b"], 2, 4), ("2024-06", ["c", "d"], 2, 2)]
    )
