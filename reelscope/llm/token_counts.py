"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids of fixed width, one document after the
other, each closed by an end-of-document id. Files are cut into blocks without
regard to documents. Each block is searched for the separator in one vector
operation; a prefix scan over the blocks of a file then tells every block where
the document that reaches into it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 19
WHOLE_BYTES = 64 << 20
# Spark holds a file in one array, which has less than 2 GiB.
LOADABLE_BYTES = (1 << 31) - (1 << 20)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            scheme, _, name = row["file"].partition(":")
            if scheme == "file":
                system, name = fs.LocalFileSystem(), "/" + name.lstrip("/")
            else:
                system, name = fs.FileSystem.from_uri(row["file"])
            with system.open_input_file(name) as file:
                tokens = file.read_at(row["size"], row["block"] * row["size"])
            yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": pa.array([row["block"]], pa.int32()),
                                              "tokens": pa.array([tokens], pa.binary())})


def token_blocks(spark: SparkSession, path: str, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS,
                 whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Cut the token files under ``path`` into blocks: ``file, block, tokens``.

    Files of up to ``whole_bytes`` are read by one task each. Of larger ones,
    every block is read by itself. In stores other than a file system, that is
    done only for files that Spark cannot load whole, and PyArrow must know the store.
    """
    size = token_bytes * block_tokens
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    ranged = F.col("length") > F.when(F.col("path").startswith("file:"), whole_bytes).otherwise(LOADABLE_BYTES)
    block = F.explode(F.sequence(F.lit(0), (F.ceil(F.col("length") / size) - 1).cast("int"))).alias("block")
    # The length alone decides first, so that Spark never opens a file that it cannot load.
    whole = (files.filter(F.col("length") <= LOADABLE_BYTES).filter(~ranged)
                  .select(F.col("path").alias("file"), "content", block)
                  .select("file", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("tokens")))
    ranges = (files.filter(ranged).select(F.col("path").alias("file"), block, F.lit(size).cast("bigint").alias("size"))
                   .repartition("file", "block"))
    return whole.unionByName(ranges.mapInArrow(_read_ranges, "file string, block int, tokens binary"))


def document_token_counts(blocks: DataFrame, separator: int, token_bytes: int = 2,
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Place and length of every document in the ``blocks`` of token files.

    Returns ``file, document, start, n_tokens, closed``: ``document`` counts
    from 0 in each file, ``start`` is the offset of its first token, and
    ``n_tokens`` leaves out the separator. Two separators in a row hold an empty
    document. Tokens after the last separator are one more document that is not
    ``closed``. All blocks of a file but its last hold ``block_tokens`` tokens.
    """
    kind = np.dtype(f"<u{token_bytes}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = np.frombuffer(batch["tokens"][row].as_buffer(), dtype=kind)
                ends = np.flatnonzero(tokens == separator).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "file": batch["file"].slice(row, 1), "block": batch["block"].slice(row, 1),
                    "size": [len(tokens)], "ends": pa.ListArray.from_arrays([0, len(ends)], pa.array(ends))})

    found = blocks.select("file", "block", "tokens").mapInArrow(
        search, "file string, block int, size bigint, ends array<int>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("block").cast("bigint") * block_tokens
    after_last = F.when(F.size("ends") > 0, begin + F.element_at("ends", -1) + 1)
    scanned = (found.withColumn("begin", begin)
                    .withColumn("open", F.coalesce(F.max(after_last).over(earlier), F.lit(0)))
                    .withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
                    .withColumn("last", F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()))
    # The end of the file closes nothing, but it ends the document that is open there.
    rest = F.col("last") & (F.coalesce(after_last, F.col("open")) < F.col("begin") + F.col("size"))
    ends = F.when(rest, F.array_append("ends", F.col("size").cast("int"))).otherwise(F.col("ends"))
    each = scanned.select("file", "begin", "open", "before", F.size("ends").alias("closed"), ends.alias("ends"),
                          F.posexplode(ends).alias("at", "end"))
    start = F.when(F.col("at") == 0, F.col("open")).otherwise(F.col("begin") + F.get("ends", F.col("at") - 1) + 1)
    return each.select("file", (F.col("before") + F.col("at")).alias("document"), start.alias("start"),
                       (F.col("begin") + F.col("end") - start).alias("n_tokens"),
                       (F.col("at") < F.col("closed")).alias("closed"))
