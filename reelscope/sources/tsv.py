"""Exact tab-separated export and import of all-string tables.

The CSV reader turns an empty unquoted field into NULL once ``\\N`` is the
NULL marker, so an empty string cannot survive a round trip through it with
quoting disabled. Exports here are plain lines: fields joined by tabs, NULL
written as ``\\N``, nothing quoted or trimmed. Imports split the text lines on
tabs, so quotes, unclosed quotes, padding, non-ASCII text and empty strings
all come back exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"


def tsv_write(df: DataFrame, path: str, overwrite: bool = False, compression: str = "none") -> None:
    """Write string columns as tab-separated text with a header line per file.

    Nothing is quoted, escaped or trimmed, NULL is written as ``\\N`` and an
    empty string as an empty field. Fields must not contain tabs or line
    breaks, as in the public dumps. An existing ``path`` is replaced only with
    ``overwrite=True``.
    """
    (df.write.mode("overwrite" if overwrite else "errorifexists")
       .option("header", "true").option("sep", "\t").option("nullValue", NULL_MARK)
       .option("compression", compression)
       .option("emptyValue", "").option("quote", "").option("escape", "")
       .option("quoteAll", "false").option("escapeQuotes", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def tsv_read_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text written with a header, binding fields by header name.

    Header lines (one per file) are dropped; ``\\N`` becomes NULL and every
    other value, including the empty string, is kept verbatim.
    """
    lines = spark.read.text(path)
    header_line = None
    # The header is the first line of any part file; it names the columns.
    first = lines.limit(1).collect()
    if first:
        header_line = first[0]["value"]
    if header_line is None:
        return spark.createDataFrame([], schema)
    names = header_line.split("\t")
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"file header lacks declared columns {missing}")
    parts = F.split(F.col("value"), "\t", -1)
    data = lines.filter(F.col("value") != header_line).select(parts.alias("_f"))
    out = []
    for f in schema.fields:
        v = F.col("_f")[names.index(f.name)]
        out.append(F.when(v != NULL_MARK, v).cast(f.dataType).alias(f.name))
    return data.select(*out)
