"""Column expressions for basket lines and item arrays."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ARRAY_LENGTH = 2**31 - 16


def parse_line_key(line: Column | str, sep: str = ",") -> Column:
    """Return the text before the first separator, or the whole line if there is none.

    Invalid UTF-8 bytes become replacement characters, as they do in the remaining tokens.
    """
    return F.make_valid_utf8(F.substring_index(line, sep, 1))


def parse_line_tokens(line: Column | str, sep: str = ",") -> Column:
    """Return all tokens after the key, including empty ones, with no quote handling or trimming."""
    return F.slice(F.split(line, re.escape(sep)), 2, MAX_ARRAY_LENGTH)


def parse_line_items(line: Column | str, sep: str = ",") -> Column:
    """Return the non-empty tokens after the key, preserving order and duplicates."""
    return F.array_remove(parse_line_tokens(line, sep), "")


def distinct_names(names: Column | str) -> Column:
    """Deduplicate names and drop nulls and empty strings. Null input yields an empty array."""
    return F.coalesce(F.array_except(names, F.array(F.lit(""), F.lit(None))), F.array())


def item_set(items: Column | str) -> Column:
    """Deduplicate an array of any type and drop nulls. Null input yields an empty array."""
    return F.coalesce(F.array_except(items, F.array(F.lit(None))), F.array())


def join_sorted_items(items: Column | str) -> Column:
    """Sort the items and join them into a comma-separated string."""
    return F.array_join(F.sort_array(items).cast("array<string>"), ",")


def is_non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def seeded_hash(seed: Column | int, value: Column | str) -> Column:
    """Return the MD5 of `<seed>:<value>`, a pseudorandom sort key reproducible in any engine."""
    return F.md5(F.concat_ws(":", F.lit(seed), value))
