"""Window, ranking and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def rolling_change(df: DataFrame, key: str | Sequence[str], order: Column, value: str,
                   rows: int = 10) -> DataFrame:
    """Add a rolling mean of ``rows`` rows, the mean of the ``rows`` rows before
    it, and their difference.

    ``currentRollingAvg`` covers this row and up to ``rows - 1`` earlier rows;
    ``previousRollingAvg`` covers up to ``rows`` earlier rows and is NULL on a
    key's first row. Frames count rows, not calendar units, so gaps are
    skipped. Both frames share one partitioning and sort.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(order)
    return (df.withColumn("currentRollingAvg", F.avg(value).over(w.rowsBetween(-(rows - 1), 0)))
              .withColumn("previousRollingAvg", F.avg(value).over(w.rowsBetween(-rows, -1)))
              .withColumn("ratingIncrease", F.col("currentRollingAvg") - F.col("previousRollingAvg")))


def rolling_change_by_range(df: DataFrame, key: str | Sequence[str], order: str, value: str,
                            span: int = 10) -> DataFrame:
    """Like :func:`rolling_change`, but frames cover ``span`` units of ``order``
    (for example calendar years) instead of ``span`` rows.

    ``currentRollingAvg`` averages rows with ``order`` in ``[x - span + 1, x]``,
    ``previousRollingAvg`` rows in the ``span`` units before that, ``[x - 2 * span
    + 1, x - span]``; missing years simply contribute nothing. Rows with a NULL ``order`` get NULL frames.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(F.col(order))
    return (df.withColumn("currentRollingAvg", F.avg(value).over(w.rangeBetween(-(span - 1), 0)))
              .withColumn("previousRollingAvg", F.avg(value).over(w.rangeBetween(-(2 * span - 1), -span)))
              .withColumn("ratingIncrease", F.col("currentRollingAvg") - F.col("previousRollingAvg")))


def top_per_group(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                  k: int = 1, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per key by ``order`` (ties broken by ``order``).

    The filter on a literal lets Spark insert a group limit before the
    shuffle, so each task forwards at most ``k`` rows per key even when a key
    holds a large share of the data.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_dense_ranks(df: DataFrame, value: str, ranks: int = 5) -> DataFrame:
    """Rows whose ``value`` is among the ``ranks`` highest distinct values.

    Ties all stay, so the result can hold more than ``ranks`` rows. The
    threshold is found from the distinct values (a ``k``-row top list), then
    applied as a broadcast filter: no global single-partition window.
    """
    distinct_top = (df.select(value).where(F.col(value).isNotNull()).distinct()
                      .orderBy(F.desc(value)).limit(ranks)
                      .agg(F.min(value).alias("_threshold")))
    return (df.crossJoin(F.broadcast(distinct_top))
              .where(F.col(value) >= F.col("_threshold"))
              .drop("_threshold"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def chart_series(df: DataFrame, label: str, value: str) -> DataFrame:
    """Ordered (label, value) pairs for a bar chart: value descending, label ascending."""
    return df.select(label, value).orderBy(F.desc_nulls_last(value), F.asc(label))


def as_of(df: DataFrame, key: str, when: str, values: Sequence[str], moments: Sequence, moment: str) -> DataFrame:
    """The last known ``values`` of every ``key`` at each of ``moments``.

    ``df`` has at most a few rows per key and time ``when``. The moments are merged
    into each key's rows in time order, and one pass carries the last non-null value
    forward. Returns ``key``, ``moment`` and for each value a struct of ``value`` and
    the time ``when`` it is from, NULL where there is none yet.
    """
    asked = F.explode(F.array(*[F.lit(m) for m in sorted(set(moments))])).alias(when)
    rows = df.select(key, when, *values, F.lit(False).alias("_asked")).unionByName(
        df.select(key).distinct().select(key, asked, F.lit(True).alias("_asked")), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(when, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.last(F.when(F.col(v).isNotNull(), F.struct(F.col(v).alias("value"), when)), ignorenulls=True).over(so_far)
              .alias(v) for v in values]
    return rows.select(key, F.col(when).alias(moment), "_asked", *known).filter("_asked").drop("_asked")
