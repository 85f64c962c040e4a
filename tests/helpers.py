"""Helpers for reading test tables without Spark and comparing results."""

import math
from functools import cached_property

import duckdb
import pytest

from basketlab.scaling.limits import create_local_df
from basketlab.sources.tables import SCHEMAS
from basketlab.sources.text import parse_baskets

# Three northern items, two southern items, one shared by both regions and one outlier.
TREES = [
    "alder,n1,n2,n3",
    "birch,n1,n2",
    "cedar,n2,n1,n3,mid",
    "date palm,s1,s2",
    "elm,n1,mid,s1",
    "fig,s2,s1,mid",
    "guava,s1,s2,isle",
    "hazel,n1,n2,n3",
]


class Tables:
    """Exposes a folder of Parquet tables as DuckDB views and plain Python values."""

    def __init__(self, folder):
        self.folder = folder
        self.connection = duckdb.connect()
        for name in SCHEMAS:
            self.connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def rows(self, sql):
        return self.connection.execute(sql).fetchall()

    @cached_property
    def lines(self):
        """Parsed `(line_pos, plant, states)` tuples in file order."""
        tokenized_lines = [
            (pos, line.split(","))
            for pos, line in sorted(self.rows("FROM plant_lines"))
        ]
        return [
            (pos, tokens[0], frozenset(tokens[1:]) - {""})
            for pos, tokens in tokenized_lines
        ]

    @cached_property
    def ranges(self):
        return {plant: states for _, plant, states in self.lines}

    @cached_property
    def state_vectors(self):
        vectors = {state: set() for _, _, states in self.lines for state in states}
        for plant, states in self.ranges.items():
            for state in states:
                vectors[state].add(plant)
        return vectors

    @cached_property
    def state_list(self):
        return [state for _, state in sorted(self.rows("FROM state_list"))]

    @cached_property
    def surveys(self):
        rows = self.rows("SELECT survey_id, plants FROM surveys")
        return {
            survey_id: frozenset(plants or ()) - {"", None}
            for survey_id, plants in rows
        }

    @cached_property
    def traits(self):
        """Valid trait vectors keyed by specimen id."""
        return {
            specimen_id: traits
            for specimen_id, traits in self.rows(
                "SELECT specimen_id, traits FROM specimens"
            )
            if len(traits or ()) == 12
            and all(x is not None and math.isfinite(x) for x in traits)
        }


def create_baskets_df(spark, lines):
    """Parse text lines into a DataFrame of `id, key, items`."""
    return parse_baskets(
        create_local_df(spark, list(enumerate(lines)), "id long, value string")
    )


def create_single_column_df(spark, values, schema):
    """Create a single-column DataFrame from `values`."""
    return create_local_df(spark, [(value,) for value in values], schema)


def assert_rows_equal(df, expected):
    """Assert that `df` has exactly the expected rows in any order, comparing floats to nine digits."""
    actual = sorted(map(tuple, df.collect()), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_numeric, expected_row)
        )


def assert_matches_sql(df, tables, sql):
    """Assert that `df` has the same columns and rows as the result of a DuckDB query."""
    cursor = tables.connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_rows_equal(df, cursor.fetchall())


def read_text_lines(folder):
    """Read the lines of all part files in a folder, in path order."""
    text = b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def _order(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | dict)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _approx_if_numeric(value):
    is_numeric = isinstance(
        value[0] if isinstance(value, list) and value else value, float
    )
    return pytest.approx(value, rel=1e-9, abs=1e-12) if is_numeric else value
