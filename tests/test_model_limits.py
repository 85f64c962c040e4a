"""Tests that models above the size limit are not collected to the driver."""

from basketlab.operators.clustering.quality import assign_leave_one_out
from basketlab.scaling.limits import MAX_MODEL_CELLS, create_local_df, session_settings
from tests.helpers import assert_rows_equal


def test_features_are_not_collected_when_centroids_exceed_limit(spark, monkeypatch):
    rows = [(n, [-1 - n % 3, *range(n, n + 5)], n % 3) for n in range(200)]
    points = create_local_df(
        spark, rows, "entity long, features array<long>, cluster long"
    )
    expected = assign_leave_one_out(points).collect()
    original_to_arrow = type(points).toArrow
    collected_tables = []

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(points), "toArrow", to_arrow_spy)
    # The features alone would fit this limit, but not their totals in all three clusters.
    with session_settings(spark, {MAX_MODEL_CELLS: 300}):
        assert_rows_equal(assign_leave_one_out(points), expected)
    assert max(map(len, collected_tables)) <= 3
