"""Size checks that guard every collect and broadcast.

The row and model size limits are session settings, so clusters with more memory can raise them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

MAX_LOCAL_ROWS = "spark.basketlab.maxLocalRows"
MAX_MODEL_CELLS = "spark.basketlab.maxModelCells"

MAX_LOCAL_BYTES = 256 * 2**20
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_LITERALS = 500
SLOT_BYTES = 8


def max_local_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to collect or broadcast."""
    return int(spark.conf.get(MAX_LOCAL_ROWS, "500000"))


def max_model_cells(spark: SparkSession) -> int:
    """Return the maximum number of values in a model that is sent to every task."""
    return int(spark.conf.get(MAX_MODEL_CELLS, "4000000"))


def max_literals(spark: SparkSession) -> int:
    """Return the maximum number of literals to inline in a query plan."""
    return min(MAX_LITERALS, max_local_rows(spark))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size in bytes as a fixed-width slot per value plus variable-length data."""
    sizes = (
        _value_bytes_sql(_quote_identifier(field.name), field.dataType)
        for field in schema
    )
    return F.expr(" + ".join(["0L", *sizes]))


def _value_bytes_sql(expr: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case VariantType():
            size_sql = f"octet_length(to_json({expr}))"
        case ArrayType(elementType=element_type):
            size_sql = f"aggregate({expr}, 0L, (n, each) -> n + {_value_bytes_sql('each', element_type)})"
        case MapType(keyType=key_type, valueType=value_type):
            arrays = {f"map_keys({expr})": key_type, f"map_values({expr})": value_type}
            size_sql = " + ".join(
                _value_bytes_sql(array, ArrayType(dtype))
                for array, dtype in arrays.items()
            )
        case StructType(fields=fields) if fields:
            field_sizes = (
                _value_bytes_sql(f"{expr}.{_quote_identifier(f.name)}", f.dataType)
                for f in fields
            )
            size_sql = " + ".join(field_sizes)
        case _:
            return f"{SLOT_BYTES}L"
    return f"{SLOT_BYTES}L + coalesce({size_sql}, 0)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fits_broadcast_limits(spark: SparkSession, rows: int, size: int) -> bool:
    """Check whether a row count and a size in bytes are within the broadcast limits."""
    return rows <= max_local_rows(spark) and size <= MAX_BROADCAST_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast, without collecting its rows."""
    rows, size = df.agg(F.count("*"), F.sum(estimate_row_bytes(df.schema))).first()
    return fits_broadcast_limits(df.sparkSession, rows, size or 0)


def collect_bounded(df: DataFrame, limit: int | None = None) -> pa.Table | None:
    """Collect `df` in full as an Arrow table, or return None if it exceeds the limits.

    The first pass fetches only the size of any row over the per-row byte budget. If there are such
    rows, a second pass collects the data after the sizes confirm that the whole table fits.
    """
    if limit is None:
        limit = max_local_rows(df.sparkSession)
    size = estimate_row_bytes(df.schema)
    row_budget = MAX_LOCAL_BYTES // (limit + 1)
    masked_cols = (
        F.when(size <= row_budget, F.col(_quote_identifier(name))).alias(name)
        for name in df.columns
    )
    table = df.select(size.alias("_size"), *masked_cols).limit(limit + 1).toArrow()
    sizes = table[0].to_numpy()
    if len(sizes) > limit or sizes.sum() > MAX_LOCAL_BYTES:
        return None
    return df.toArrow() if (sizes > row_budget).any() else table.remove_column(0)


def collect_rows(df: DataFrame, limit: int | None = None) -> list[tuple] | None:
    """Like `collect_bounded`, but return the rows as tuples of Python values."""
    table = collect_bounded(df, limit)
    if table is None:
        return None
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows_or_raise(df: DataFrame, limit: int, description: str) -> list[tuple]:
    """Collect `df` as tuples, raising ValueError if it exceeds the limits."""
    rows = collect_rows(df, limit)
    if rows is None:
        raise ValueError(f"at most {limit} {description} are supported")
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that the optimizer knows its size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), spark_schema)


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
