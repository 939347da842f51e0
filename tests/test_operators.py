"""Reusable operators on small made-up frames."""

from __future__ import annotations

from reelscope.operators.ranking import chart_series, top_dense_ranks
from reelscope.operators.relational import group_mode, join_above_mean


def test_group_mode(spark):
    modes = spark.createDataFrame([("x", "B"), ("x", "A"), ("x", "B"), ("x", "A"), ("y", "C")], "k string, g string")
    assert sorted(tuple(r) for r in group_mode(modes, "k", "g").collect()) == [("x", "A", 2), ("y", "C", 1)]


def test_join_above_mean_and_dense_ranks(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (6.0,), (6.0,)], "v double")
    assert sorted(r["v"] for r in join_above_mean(df, "v", 1.25).collect()) == [6.0, 6.0]
    assert sorted(r["v"] for r in top_dense_ranks(df, "v", 2).collect()) == [4.0, 6.0, 6.0]


def test_chart_series(spark):
    pairs = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "label string, value double")
    assert [r["label"] for r in chart_series(pairs, "label", "value").collect()] == ["c", "a", "b"]
