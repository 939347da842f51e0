"""Loading the raw catalog: tab-separated dumps or Parquet copies of them."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.sources.schemas import (
    CATALOG_TABLES, RATING_FEED_SCHEMA, RAW_SCHEMAS, TITLE_DUMPS_SCHEMA, TSV_FILE_NAMES)


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Missing columns raise; extra columns in the source are dropped, so a dump
    that gains or reorders fields still binds correctly.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}; has {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` in its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def raw_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw catalog table under ``root``, bound by name to its all-string schema.

    ``fmt='parquet'`` reads ``{root}/{name}.parquet``; ``fmt='tsv'`` reads the
    public dump file name (``title.basics.tsv`` or ``title.basics.tsv.gz`` and so on) as
    plain tab-separated text: no quoting, ``\\N`` as NULL, everything else
    verbatim.
    """
    schema = RAW_SCHEMAS[name]
    root = root.rstrip("/")
    if fmt == "parquet":
        return bind_by_name(spark.read.parquet(f"{root}/{name}.parquet"), schema)
    if fmt == "tsv":
        from reelscope.sources.tsv import tsv_read_exact

        path = f"{root}/{TSV_FILE_NAMES[name]}"
        return tsv_read_exact(spark, path if path_exists(spark, path) else f"{path}.gz", schema)
    raise ValueError(f"unknown catalog format {fmt!r}")


def rating_feed(spark: SparkSession, root: str) -> DataFrame:
    """The typed rating feed stored as Parquet under ``root``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/rating_feed.parquet")
    return bind_by_name(df, RATING_FEED_SCHEMA)


def title_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Successive daily dumps of the catalog, each row with its ``dumpDate``."""
    return bind_by_name(spark.read.parquet(f"{root.rstrip('/')}/title_dumps.parquet"), TITLE_DUMPS_SCHEMA)


def title_requests(spark: SparkSession, root: str) -> DataFrame:
    """Titles that people asked for, as typed: ``requestId, text``."""
    return spark.read.parquet(f"{root.rstrip('/')}/title_requests.parquet").select(
        F.col("requestId").cast("bigint"), F.col("text").cast("string"))


@dataclass(frozen=True)
class Catalog:
    """The six raw catalog tables, all columns strings, as loaded."""

    title_basics: DataFrame
    title_ratings: DataFrame
    title_crew: DataFrame
    name_basics: DataFrame
    title_episode: DataFrame
    title_akas: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **tables: DataFrame) -> "Catalog":
        return Catalog(**{**self.tables(), **tables})


def load_catalog(spark: SparkSession, root: str, fmt: str | None = None) -> Catalog:
    """Load all six catalog tables from one folder (any Hadoop-readable URI).

    Without ``fmt`` the folder is read as Parquet if it holds
    ``title_basics.parquet``, and as tab-separated dumps otherwise.
    """
    if not root:
        raise ValueError("a catalog folder is required")
    if fmt is None:
        fmt = "parquet" if path_exists(spark, f"{root.rstrip('/')}/title_basics.parquet") else "tsv"
    return Catalog(**{name: raw_table(spark, root, name, fmt) for name in CATALOG_TABLES})


def save_catalog(cat: Catalog, root: str) -> Catalog:
    """Write the raw tables once as Parquet under ``root``, in files of even size, and return them as written."""
    for name, table in cat.tables().items():
        table.hint("rebalance").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return load_catalog(table.sparkSession, root, "parquet")
