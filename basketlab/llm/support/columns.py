"""Column expressions over the `doc_id` and `text` of a document."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a sort key that treats null as the largest id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def split_on_whitespace(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of `text`, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the `doc_id` string's CRC-32 mod `num_folds` is `fold`. Null ids are in no fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]
