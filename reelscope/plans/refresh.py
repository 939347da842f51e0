"""Applying a new daily catalog dump to the cleaned tables, by key.

A daily dump is a full copy of each table. Applying it by key classifies every
key as inserted (new in the dump), updated (present in both, values differ),
deleted (withdrawn: absent from the dump) or unchanged, writes the refreshed
table and reports the counts. Values are compared in full, so no hash collision
can hide a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans.catalog_io import typed_table
from reelscope.session import claim_output_root
from reelscope.sources.catalog import Catalog
from reelscope.sources.schemas import RAW_SCHEMAS

# Tables refreshed by key, with the columns that identify a row.
REFRESH_KEYS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "name_basics": ("nconst",),
    "title_crew": ("tconst",),
    "title_episode": ("tconst",),
    "title_akas": ("titleId", "ordering"),
}


def diff_by_key(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key of either side with its change: insert, update, delete or unchanged.

    A key may have several rows. It is unchanged when both sides hold the same
    rows equally often. Grouping compares values null-safely and needs no join.
    """
    old = current.withColumn("_side", F.lit(1))
    both = old.unionByName(incoming.withColumn("_side", F.lit(0)))
    rows = both.groupBy(*incoming.columns).agg(F.sum("_side").alias("_old"), F.sum(1 - F.col("_side")).alias("_new"))
    change = (F.when(F.sum("_old") == 0, "insert").when(F.sum("_new") == 0, "delete")
               .when(F.bool_and(F.col("_old") == F.col("_new")), "unchanged").otherwise("update"))
    return rows.groupBy(*keys).agg(change.alias("change"))


def catalog_daily_refresh(spark: SparkSession, current: Catalog, dump: Catalog, out_root: str) -> DataFrame:
    """Apply ``dump`` to the cleaned, typed tables of ``current``; write the refreshed tables.

    Returns one row per table: inserted, updated, deleted and unchanged keys,
    and the rows of the refreshed table as written.
    """
    out_root = claim_output_root(spark, out_root)
    summary = None
    for name, keys in REFRESH_KEYS.items():
        cols = RAW_SCHEMAS[name].names
        old = typed_table(name, current.tables()[name].select(*cols))
        new = typed_table(name, dump.tables()[name].select(*cols))
        if name == "title_crew":
            # The cleaned crew table has one row per credit; its key is the pair.
            keys = ("tconst", "director")
        # The dump is a full copy: its rows, repeats included, are the refreshed table.
        path = f"{out_root}/{name}"
        new.write.mode("overwrite").parquet(path)
        counts = diff_by_key(old, spark.read.parquet(path), keys).groupBy().pivot("change", ["insert", "update", "delete", "unchanged"]).count()
        row = (counts.crossJoin(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rowsAfter")))
               .select(F.lit(name).alias("table"),
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(a) for c, a in
                         (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"),
                          ("unchanged", "unchanged"))],
                       "rowsAfter"))
        summary = row if summary is None else summary.unionByName(row)
    return summary
