"""Sessionize each observer's records into baskets (outings), split by an inactivity gap.

Records are pre-aggregated into time slots as long as the maximum gap, since one slot cannot contain
two sessions. Slots can be merged in any order, so late records can be added to sessions at any
time. The time range bounds the number of slots, even for the most active observer.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.values import time_slot

SLOT_SCHEMA = (
    "observer long, slot long, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "records long, items array<string>"
)


def aggregate_time_slots(records: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate `observer, time, item` records by slot, dropping null observers and times."""
    spans = records.dropna(subset=["observer", "time"]).select(
        "observer",
        time_slot("time", max_gap).alias("slot"),
        F.col("time").alias("started_at"),
        F.col("time").alias("ended_at"),
        F.lit(1).alias("records"),
        "item",
    )
    return _aggregate_spans(spans, "slot")


def merge_slots(slots: DataFrame) -> DataFrame:
    """Merge slot aggregates from any number of batches into one row per observer and slot."""
    return _aggregate_spans(_explode_slot_items(slots), "slot")


def sessionize_slots(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group slots into sessions, starting a new one after any gap longer than `max_gap`.

    Returns `observer, started_at, ended_at, records, items`. Only the slot timestamps go through
    the per-observer window. The items are joined back afterwards.
    """
    observer_window = Window.partitionBy("observer").orderBy("slot")
    gap = F.col("started_at") - F.lag("ended_at").over(observer_window)
    is_session_start = F.coalesce(gap > F.lit(max_gap), F.lit(True)).cast("long")
    session_ids = slots.select(
        "observer", "slot", is_session_start.alias("sets_out")
    ).select(
        "observer", "slot", F.sum("sets_out").over(observer_window).alias("outing")
    )
    session_items = _explode_slot_items(slots.join(session_ids, ["observer", "slot"]))
    return _aggregate_spans(session_items, "outing").drop("outing")


def _explode_slot_items(slots: DataFrame) -> DataFrame:
    exploded = slots.select("*", F.posexplode_outer("items").alias("place", "item"))
    return exploded.withColumn(
        "records", F.when(F.col("place") > 0, 0).otherwise(F.col("records"))
    )


def _aggregate_spans(spans: DataFrame, key: str) -> DataFrame:
    return spans.groupBy("observer", key).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("records").alias("records"),
        F.collect_set("item").alias("items"),
    )
