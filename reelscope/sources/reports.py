"""Report sinks: printing, saving as CSV and reading saved reports back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def report_show(df: DataFrame, heading: str, n: int = 20) -> DataFrame:
    """Print a heading and up to ``n`` untruncated rows; return the frame printed.

    The report is first checkpointed (reliably, to the shared checkpoint
    folder), so printing it and handing it on compute it only once.
    """
    from reelscope.session import reliable_checkpoint

    saved = reliable_checkpoint(df)
    print(f"=== {heading} ===")
    saved.show(n, truncate=False)
    return saved


def report_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save a report as one CSV file with a header.

    Reports are small by construction (top-k lists and one-row metrics), so a
    single output file is written. An existing ``path`` is replaced only with
    ``overwrite=True`` (used for outputs under a folder this library claimed).
    """
    (df.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists")
       .option("header", "true").option("emptyValue", "").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def report_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved report back with its declared, typed schema."""
    return (spark.read.option("header", "true").option("enforceSchema", "false").option("escape", '"')
            .schema(schema).csv(path))
