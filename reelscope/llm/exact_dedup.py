"""Exact duplicate documents by deterministic block naming.

A text is cut into blocks of fixed size. Equal blocks get equal integer names,
taken from the sort order of the distinct blocks. Adjacent names are then
paired, and the distinct pairs are named the same way, until one name is left
for each document. Two documents have the same name after the same number of
steps exactly when their texts are equal byte for byte; no step trusts a hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.storage import keep_rows, stored, with_row_key

BLOCK_BYTES = 4096
# Names are the bucket of the content followed by its rank there. 2^20 buckets
# keep a bucket small however many blocks there are.
_BUCKET_BITS = 20


def _ranked(distinct: DataFrame, bucket_of: Column, order: list[str]) -> DataFrame:
    """Give distinct rows integer names by their sort order within buckets."""
    size = 1 << (62 - _BUCKET_BITS)
    within = Window.partitionBy("_bucket").orderBy(*order)
    return (distinct.withColumn("_bucket", F.pmod(bucket_of, F.lit(1 << _BUCKET_BITS)))
                    .withColumn("name", F.col("_bucket") * F.lit(size) + F.row_number().over(within))
                    .drop("_bucket"))


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``block`` replaced by its integer ``name``.

    Blocks are compared in full once, in the distinct aggregate. Joining the
    names back goes by the block's hash; only hashes that turn out to stand for
    several blocks carry the blocks themselves along.
    """
    distinct = blocks.select("hash", "block").distinct()
    per_hash = stored(distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("n")), "block-hashes")
    single = per_hash.filter("n = 1").select("hash", F.lit(None).cast("binary").alias("block"))
    clashing = per_hash.filter("n > 1").select("hash")
    if clashing.isEmpty():
        names = _ranked(single, F.col("hash"), ["hash"]).drop("block")
        return blocks.drop("block").join(names, "hash").drop("hash")
    both = single.unionByName(distinct.join(clashing, "hash", "left_semi"))
    names = _ranked(both, F.col("hash"), ["hash", "block"])
    names = names.withColumnRenamed("hash", "_hash").withColumnRenamed("block", "_block")
    same = (F.col("hash") == F.col("_hash")) & (F.col("_block").isNull() | (F.col("block") == F.col("_block")))
    return blocks.join(names, same).drop("hash", "_hash", "block", "_block")


def _named_pairs(names: DataFrame) -> DataFrame:
    """Pair adjacent names of each document and name the distinct pairs."""
    even = F.col("pos") % 2 == 0
    pairs = (names.groupBy("doc_id", "text_hash", F.floor(F.col("pos") / 2).alias("pos"),
                           F.ceil(F.col("blocks") / 2).alias("blocks"))
                  .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                       F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
    distinct = pairs.select("left", "right").distinct()
    named = _ranked(distinct, F.xxhash64("left", "right"), ["left", "right"])
    return pairs.join(named, ["left", "right"]).drop("left", "right")


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One identity ``(level, name)`` for each document: ``doc_id, text_hash, level, name``.

    A null text is an empty one. Rows that repeat both ``doc_id`` and text give
    one row.
    """
    body = F.col("text").cast("binary")
    last = F.greatest(F.ceil(F.length(body) / F.lit(block_bytes)), F.lit(1)) - 1
    blocks = (with_row_key(docs)
              .select("doc_id", "text_hash", (last + 1).alias("blocks"), body.alias("body"),
                      F.posexplode(F.sequence(F.lit(0).cast("bigint"), last)).alias("pos", "_at"))
              .select("doc_id", "text_hash", "blocks", F.col("pos").cast("bigint").alias("pos"),
                      F.substring("body", (F.col("_at") * block_bytes + 1).cast("int"),
                                  F.lit(block_bytes)).alias("block"))
              .withColumn("hash", F.xxhash64("block")))
    names = stored(_named_blocks(blocks), "names-0")
    longest = names.agg(F.max("blocks")).first()[0] or 1
    finished, level = [], 0
    while True:
        finished.append(names.filter("blocks = 1")
                             .select("doc_id", "text_hash", F.lit(level).alias("level"), "name"))
        if longest == 1:
            return reduce(DataFrame.unionByName, finished).distinct()
        level, longest = level + 1, (longest + 1) // 2
        names = stored(_named_pairs(names.filter("blocks > 1")), f"names-{level}")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical texts; of each group the largest ``doc_id`` stays.

    Returns ``doc_id, text_hash, keep_id, group_size, kept``, one row for each
    distinct pair of ``doc_id`` and text. Null texts equal empty ones. A null
    ``doc_id`` never stays ahead of a row that has one. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    names = stored(document_names(docs, block_bytes), "identities")
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"),
                                                F.count(F.lit(1)).alias("group_size"))
    return (names.join(groups, ["level", "name"])
                 .select("doc_id", "text_hash", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one row of each group of identical texts, all columns kept."""
    return keep_rows(docs, exact_duplicates(docs, block_bytes).filter("kept"))
