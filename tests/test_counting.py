"""Test single-pass basket counting, which the streaming jobs use for each micro-batch."""

from basketlab.operators.mining.counting import CHUNK_ITEMS, BasketCounter
from basketlab.scaling.limits import create_local_df
from tests.helpers import assert_rows_equal


def test_single_pass_count_uses_one_python_worker_per_task(spark, monkeypatch):
    rows = [
        (1, [0, 1, 1, None]),
        (1, None),
        (2, [1, 0]),
        (1, list(range(CHUNK_ITEMS + 1))),
    ]
    baskets_df = create_local_df(spark, rows, "month int, items array<long>")
    map_in_arrow = type(baskets_df).mapInArrow

    def checked_map_in_arrow(df, *args):
        assert "MapInArrow" not in df._jdf.queryExecution().analyzed().toString()
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(baskets_df), "mapInArrow", checked_map_in_arrow)
    counter = BasketCounter(baskets_df, "month", reuse=False)
    counts = counter.count({1: [(), (0, 1)], 2: [(0, 1), (0, 2)]})
    assert counts == {1: {(): 3, (0, 1): 2}, 2: {(0, 1): 1, (0, 2): 0}}
    pairs_df = counter.pairs().where("item_a = 0 AND item_b IN (1, 2)")
    assert_rows_equal(pairs_df, [(1, 0, 1, 2), (1, 0, 2, 1), (2, 0, 1, 1)])
