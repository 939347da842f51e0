"""Training shards that all hold the sources in the same proportions.

Rows are put in a seeded random order within their source. A row's fractional
rank is its place there, shifted by a random part of a place for each source,
divided by the size of the source. Sorting all rows by fractional rank spreads
every source evenly over the whole order, and sources of a few rows among each
other, so cutting it into equal stretches gives shards that each match the
overall mixture.

Ranks come from counts of small hash ranges plus the place within the range,
so no source and no shard is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000


def _places(rows: DataFrame, groups: list[str], position: Column, order: list[str], ranges: int,
            name: str) -> DataFrame:
    """Add ``name``, the place (from 0) of each row in its group by ``position`` and ``order``.

    ``position`` lies in 0 to 1 and rises with the order wanted.
    """
    ranged = rows.withColumn("_range", F.least(F.floor(position * ranges), F.lit(ranges - 1)))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
                    .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                    .select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_range").alias("_r"), "_start"))
    same = F.col("_range") == F.col("_r")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    within = Window.partitionBy(*groups, "_range").orderBy(*order)
    return (ranged.withColumn("_place", F.row_number().over(within) - 1)
                  .join(starts, same)
                  .withColumn(name, F.col("_start") + F.col("_place"))
                  .drop("_range", "_place", "_r", "_start", *[f"_{g}" for g in groups]))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Assign every row to one of ``shards`` shards; their row counts differ by at most one.

    Returns ``doc_id, source, size, text_crc32, shard, slot``: ``size`` is the
    bytes of the text plus one, ``slot`` the gapless place within the shard.
    A null text counts as empty and null sources form a source of their own.
    Repeated rows are placed separately. Reruns give the same shards.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", (F.length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    total = docs.count()
    ranges = max(1, total // ROWS_PER_RANGE)

    def uniform(*columns: str) -> Column:
        """A number in 0 to 1 from the top 53 bits of a seeded hash."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)

    rows = rows.withColumn("_u", uniform("doc_id", "text_crc32", "size"))
    order = ["_u", "doc_id", "text_crc32", "size"]
    ranked = _places(rows, ["source"], F.col("_u"), order, ranges, "_rank")
    sizes = rows.groupBy(F.col("source").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = (ranked.join(sizes, F.col("source").eqNullSafe(F.col("_of")))
                    .withColumn("_fraction", (F.col("_rank") + uniform("source")) / F.col("_rows"))
                    .withColumn("_all", F.lit(0)))
    placed = _places(ranked, ["_all"], F.col("_fraction"), ["_fraction", "source", *order], ranges, "_at")
    # Shard s starts at ceil(s * total / shards), so counts differ by at most one.
    shard = F.expr(f"(_at * {shards}) div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_at") - start)
                  .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                          F.col("slot").cast("bigint").alias("slot")))
