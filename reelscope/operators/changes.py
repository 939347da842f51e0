"""Changes between successive full copies of a table.

A supplier that sends its whole table every day changes little from day to day.
The change log keeps only the difference: for each day, the keys whose values
differ from the copy before, with their values before and after. Any past copy,
the history of a key and running statistics all follow from the log, and its
size grows with the changes, not with the copies.

Each day is one partition of the log, written whole, so a day that is added
again after a failure, or by mistake, replaces itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.session import claim_output_root
from reelscope.sources.catalog import path_exists

DAY = "day"


def write_day(df: DataFrame, path: str, day: dt.date) -> None:
    """Write ``df`` as the partition of ``day``, in place of what that partition held."""
    claim_output_root(df.sparkSession, path)
    (df.withColumn(DAY, F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(DAY).parquet(path))


def empty_row(like: DataFrame) -> DataFrame:
    """One row of nulls with the columns of ``like``."""
    return like.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema])


def recorded_days(spark: SparkSession, path: str) -> list[dt.date]:
    """The days that the table under ``path`` holds, oldest first."""
    if not path_exists(spark, path):
        return []
    return [row[DAY] for row in spark.read.schema(f"{DAY} date").parquet(path).distinct().orderBy(DAY).collect()]


def state_before(log: DataFrame, day: dt.date) -> DataFrame:
    """``key, values``: the keys present in the last copy before ``day``."""
    return (log.filter((F.col(DAY) < F.lit(day)) & F.col("key").isNotNull())
               .groupBy("key").agg(F.max_by("after", DAY).alias("values"))
               .filter(F.col("values").isNotNull()))


def record_changes(copy: DataFrame, key: str, path: str, day: dt.date) -> bool:
    """Compare ``copy``, the whole table on ``day``, with the copy before and log what changed.

    The log under ``path`` holds ``key, before, after`` for each day; ``before``
    is null for a new key and ``after`` for a withdrawn one. NULL equals NULL.
    Rows without a key are left out; of rows that share a key, the least counts.
    One more row, without a key, marks a day that changed nothing.

    Copies must come in order of their days. The latest day may be added again, which
    replaces it; adding an earlier recorded day again does nothing. Returns whether
    the log was written.
    """
    spark = copy.sparkSession
    days = recorded_days(spark, path)
    if days and day < days[-1]:
        if day in days:
            return False
        raise ValueError(f"{day} was never recorded, but {days[-1]} already is; add copies in order")
    values = F.struct(*[c for c in copy.columns if c != key])
    now = (copy.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), values.alias("after"))
               .groupBy("key").agg(F.min("after").alias("after")))
    earlier = [d for d in days if d < day]
    if earlier:
        before = state_before(spark.read.parquet(path), day).withColumnRenamed("values", "before")
        changed = now.join(before, "key", "full_outer").filter(~F.col("before").eqNullSafe(F.col("after")))
    else:
        changed = now.withColumn("before", F.lit(None).cast(now.schema["after"].dataType))
    changed = changed.select("key", "before", "after")
    write_day(changed.unionByName(empty_row(changed)), path, day)
    return True
