"""Intermediate tables in the shared folder, and joining decisions back to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as a table in the shared folder.

    The returned frame reads that table, so later steps neither recompute
    ``df`` nor depend on the executors that computed it, and the planner knows
    its true size when it chooses joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty), ``text_hash`` and the columns ``more`` of every row.

    ``doc_id`` and ``text_hash`` together tell rows apart even where a
    ``doc_id`` is null or used twice.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"), *more)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def rows_once(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``kept``, some rows of ``docs``, with repeated rows once.

    Texts are only shuffled for that if a narrow count shows that there are any.
    """
    rows = with_row_key(docs).groupBy("doc_id", "text_hash").count()
    if rows.filter("count > 1").isEmpty():
        return kept
    digest = unused_name(kept, "text_hash")
    return (kept.withColumn(digest, F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))
                .dropDuplicates(["doc_id", digest]).drop(digest))


def row_matches(*more: str) -> Column:
    """Whether row ``d`` of the documents has the key of row ``k``: ``doc_id``, ``text_hash`` and the columns ``more``."""
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
    same &= F.xxhash64(F.coalesce(F.col("d.text"), F.lit(""))) == F.col("k.text_hash")
    for name in more:
        same &= F.col(f"d.{name}").eqNullSafe(F.col(f"k.{name}"))
    return same


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose row key is in ``keys``; repeated rows once.

    ``keys`` holds ``doc_id`` and ``text_hash``.
    """
    return rows_once(docs, docs.alias("d").join(keys.alias("k"), row_matches(), "left_semi"))
