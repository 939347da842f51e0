"""Relational operators the catalog analyses share.

Each is a thin, lazy composition of DataFrame calls. Sides that are joined
with a broadcast hint are ones whose size is bounded by construction (one row
or ``k`` rows); every other join is left to the planner and to adaptive
execution, which broadcasts only what it measured to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_anti(df: DataFrame, excluded: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no match in ``excluded``."""
    return df.join(excluded, key, "left_anti")


def join_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The broadcast is safe: a global aggregate always has exactly one row.
    """
    return df.crossJoin(F.broadcast(one_row))


def global_avg(df: DataFrame, value: str, alias: str) -> DataFrame:
    """One-row mean of ``value``; NULL when there are no rows."""
    return df.agg(F.avg(value).alias(alias))


def group_mode(df: DataFrame, key: str | Sequence[str], value: str,
               value_alias: str | None = None, count_alias: str = "valueCount") -> DataFrame:
    """Most frequent ``value`` per key, ties to the lowest value.

    Written as a count followed by an ``min_by`` aggregate instead of a
    ranking window: both steps aggregate partially before their shuffle, so a
    key holding a large share of the rows never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_alias))
    order = F.struct((-F.col(count_alias)).alias("negCount"), F.col(value).alias("v"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.struct(value, count_alias), order).alias("_best")
    ).select(*keys, F.col(f"_best.{value}").alias(value_alias or value),
             F.col(f"_best.{count_alias}").alias(count_alias))


def conditional_share(within: Column, hit: Column) -> Column:
    """Percentage of rows meeting ``within`` that also meet ``hit``; NULL if none do."""
    num = F.count_if(within & hit).cast("double")
    den = F.count_if(within).cast("double")
    return F.try_divide(F.lit(100.0) * num, den)


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                  cols: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    ``max_by`` over a struct aggregates partially on each map task, so a hot
    key costs one small partial row per task rather than a sorted window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
              .agg(F.max_by(payload, ordering).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def unpivot_metrics(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn a one-row result into ``(metric, value)`` rows, one per column."""
    return df.unpivot([], list(cols), "metric", "value")


def join_above_mean(df: DataFrame, value: str, factor: float, digits: int = 9) -> DataFrame:
    """Rows whose ``value`` is at least ``factor`` times the frame's own mean.

    The mean is a one-row aggregate joined by broadcast; the threshold is
    snapped to ``digits`` decimals so the comparison does not depend on
    summation order.
    """
    mean = df.agg(F.avg(value).alias("_mean"))
    threshold = (F.col("_mean") * F.lit(factor)).try_cast(f"decimal(20,{digits})").cast("double")
    return join_scalar(df, mean).filter(F.col(value) >= threshold).drop("_mean")
