"""Column expressions for counts, timestamps and literals."""

import json
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_product(a: Column | str, b: Column | str) -> Column:
    """Multiply two counts without overflow, for comparing fractions by cross-multiplication."""
    left, right = (
        F.col(operand) if isinstance(operand, str) else operand for operand in (a, b)
    )
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def month_label(ts: Column | str) -> Column:
    """Format a timestamp's stored month like `2023-04`, regardless of the session time zone."""
    return F.when(
        F.isnotnull(ts), F.format_string("%04d-%02d", F.year(ts), F.month(ts))
    )


def month_number(ts: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(ts) * 12 + F.month(ts)


def month_number_to_label(month_col: str) -> Column:
    """Convert a `month_number` to the corresponding `month_label`."""
    elapsed = F.col(month_col) - 1
    return F.format_string(
        "%04d-%02d", F.floor(elapsed / 12), F.pmod(elapsed, F.lit(12)) + 1
    )


def year_start(year: int) -> Column:
    """Return midnight on 1 January as a `timestamp_ntz` literal, allowing predicate pushdown."""
    return F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def time_slot(ts_col: str, duration: timedelta) -> Column:
    """Return the time bucket index of a `timestamp_ntz`. Buckets span at most `duration`."""
    seconds = (F.col(ts_col) - year_start(1)).cast("long")
    return F.floor(seconds / (duration // timedelta(seconds=1)))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts. The optimizer evaluates it once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return the SQL type of a column, for building schemas."""
    return df.schema[column].dataType.simpleString()


def get_element_type(df: DataFrame, column: str) -> str:
    """Return the SQL element type of an array column."""
    return df.schema[column].dataType.elementType.simpleString()
