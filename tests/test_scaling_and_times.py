"""Constant columns, strict event times and rule thresholds in feature units."""

from ledgerlens.functions.time import parse_event_time
from ledgerlens.mining.matrix import column_stats
from ledgerlens.mining.trees import GRID_MIN_LEAF, Node, grid, rule_paths


def test_constant_columns_keep_scale_one(spark):
    df = spark.range(0, 196, 1, 4).selectExpr("1.0D AS a", "0.001D AS b", "double(id) AS c", "double(NULL) AS d")
    stats = column_stats(df, ["a", "b", "c", "d"])
    assert stats["a"] == (1.0, 1.0) and stats["b"] == (0.001, 1.0) and stats["d"] == (0.0, 1.0)
    assert stats["c"][1] > 50


def test_a_line_break_after_the_time_is_refused(spark):
    df = spark.createDataFrame([("2024-03-05 07:04:09",), ("2024-03-05 07:04:09\n",)], "t string")
    got = [r[0] for r in df.select(parse_event_time(df.t)).collect()]
    assert got[0] is not None and got[1] is None


def test_grid_varies_the_leaf_first():
    first = grid()[:len(GRID_MIN_LEAF)]
    assert [leaf for _, leaf, _ in first] == list(GRID_MIN_LEAF) and len({(d, s) for d, _, s in first}) == 1


def test_ratio_thresholds_lose_the_model_shift():
    leaves = Node(5, (5.0, 0.0)), Node(5, (0.0, 5.0))
    for column, want in (("inout5mn", 1.5), ("freq30s", 1.501)):
        tree = Node(10, (5.0, 5.0), feature=0, threshold=1.501, left=leaves[0], right=leaves[1])
        assert rule_paths(tree, [column])[0][0] == [(column, ">", want)]
