"""Catalog ingestion, export and report delivery.

These jobs move data in and out: typed, cleaned tables written for later
jobs; raw tables exported to text and read back verbatim; reports printed and
saved as CSV. Each writes with overwrite semantics, so a rerun (for example
after a lost executor fails the job) replaces its own earlier output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions import parse_double, parse_int
from reelscope.operators.ranking import chart_series
from reelscope.plans import directors, genres, localization, series
from reelscope.plans.cleaning import director_credits
from reelscope.plans.quality import catalog_quality_profile, column_profile
from reelscope.session import claim_output_root, reliable_checkpoint
from reelscope.sources.catalog import Catalog, save_catalog
from reelscope.sources.reports import report_csv, report_scan, report_show
from reelscope.sources.schemas import (
    CATALOG_TABLES, DOUBLE_COLUMNS, INT_COLUMNS, RAW_SCHEMAS, REPORT_SCHEMAS)
from reelscope.sources.tsv import tsv_read_exact, tsv_write


def typed_table(name: str, raw: DataFrame) -> DataFrame:
    """The cleaned, typed form of one raw catalog table.

    Titles need a key, ratings need both raw values, crew becomes one row per
    listed director, people need a name; episodes and alternative titles keep
    every row. Numeric columns are parsed after trimming; failures are NULL.
    """
    if name == "title_basics":
        df = raw.filter(F.col("tconst").isNotNull())
    elif name == "title_ratings":
        df = raw.filter(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    elif name == "title_crew":
        return director_credits(raw)
    elif name == "name_basics":
        df = raw.filter(F.col("primaryName").isNotNull())
    else:
        df = raw
    ints, doubles = set(INT_COLUMNS.get(name, ())), set(DOUBLE_COLUMNS.get(name, ()))
    return df.select(*[parse_int(c).alias(c) if c in ints
                       else parse_double(c).alias(c) if c in doubles
                       else F.col(c) for c in df.columns])


def catalog_ingest(spark: SparkSession, cat: Catalog, out_root: str) -> DataFrame:
    """Write the cleaned, typed tables and per-column parse failures under ``out_root``.

    Returns rows read and written per table, counted from the written output.
    """
    out_root = claim_output_root(spark, out_root)
    counts = None
    failures = None
    for name in CATALOG_TABLES:
        raw = cat.tables()[name].select(*RAW_SCHEMAS[name].names)
        typed_table(name, raw).write.mode("overwrite").parquet(f"{out_root}/{name}")
        prof = (column_profile(raw, name)
                .filter(F.col("column").isin(*INT_COLUMNS.get(name, ()), *DOUBLE_COLUMNS.get(name, ())))
                .select("table", "column", F.col("unparsable").alias("failedToParse")))
        failures = prof if failures is None else failures.unionByName(prof)
        written = spark.read.parquet(f"{out_root}/{name}")
        row = (raw.agg(F.count(F.lit(1)).alias("rowsRead"))
               .crossJoin(written.agg(F.count(F.lit(1)).alias("rowsWritten")))
               .select(F.lit(name).alias("table"), "rowsRead", "rowsWritten"))
        counts = row if counts is None else counts.unionByName(row)
    failures.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/_parse_failures")
    return counts


def catalog_tsv_roundtrip(spark: SparkSession, cat: Catalog, out_root: str) -> DataFrame:
    """Export each raw table as tab-separated text and compare what reads back.

    ``rowsChanged`` counts input rows with no identical row read back, as a
    multiset difference (``exceptAll``), so repeats must survive too.
    """
    out_root = claim_output_root(spark, out_root)
    result = None
    for name in CATALOG_TABLES:
        schema = RAW_SCHEMAS[name]
        src = cat.tables()[name].select(*schema.names)
        tsv_write(src, f"{out_root}/{name}", overwrite=True)
        back = tsv_read_exact(spark, f"{out_root}/{name}", schema)
        changed = src.exceptAll(back).agg(F.count(F.lit(1)).alias("rowsChanged"))
        row = (src.agg(F.count(F.lit(1)).alias("rowsWritten"))
               .crossJoin(back.agg(F.count(F.lit(1)).alias("rowsReadBack")))
               .crossJoin(changed)
               .select(F.lit(name).alias("table"), "rowsWritten", "rowsReadBack", "rowsChanged"))
        result = row if result is None else result.unionByName(row)
    return result


REPORT_HEADINGS = (
    "Top Genre Trend Opportunities",
    "Top Director Performance",
    "Top TV Series Benchmarking",
    "French Localization Insight",
)


def four_reports(cat: Catalog) -> list[DataFrame]:
    """Reports A to D with their default parameters, in print order.

    The frames that reports B and C read in several branches are computed
    once into the shared checkpoint folder.
    """
    return [genres.top_genre_trends(cat),
            directors.top_directors(cat, rows=reliable_checkpoint(directors.director_movies(cat))),
            series.top_series_benchmark(cat, profile=reliable_checkpoint(series.series_profile(cat))),
            localization.localization_share(cat)]


def catalog_reports_entry(spark: SparkSession, cat: Catalog, show_rows: int = 20) -> DataFrame:
    """Print the four reports under their headings; return how many rows each showed."""
    shown = []
    for i, (heading, report) in enumerate(zip(REPORT_HEADINGS, four_reports(cat)), start=1):
        printed = report_show(report, heading, show_rows)
        shown.append((i, heading, printed.limit(show_rows).count()))
    return spark.createDataFrame(shown, "ordinal int, heading string, rowsShown bigint")


SAVED_REPORT_NAMES = ("top_genre_trends", "top_directors", "top_tv_series", "localization_summary")


def report_export(spark: SparkSession, cat: Catalog, out_root: str) -> DataFrame:
    """Save the four reports as CSV with headers, then read each back typed."""
    out_root = claim_output_root(spark, out_root)
    frames = [*four_reports(cat)[:3], localization.localization_metric_summary(cat)]
    result = None
    for name, df in zip(SAVED_REPORT_NAMES, frames):
        path = f"{out_root}/{name}"
        report_csv(df, path, overwrite=True)
        header = ",".join(df.columns)
        written = (spark.read.text(path).filter(F.col("value") != header)
                   .agg(F.count(F.lit(1)).alias("rowsWritten")))
        back = report_scan(spark, path, REPORT_SCHEMAS[name]).agg(F.count(F.lit(1)).alias("rowsReadBack"))
        row = written.crossJoin(back).select(F.lit(name).alias("report"), "rowsWritten", "rowsReadBack")
        result = row if result is None else result.unionByName(row)
    return result


def genre_trend_chart_series(spark: SparkSession, saved_report_a: str) -> DataFrame:
    """The ordered (genre, increase) pairs behind the genre-trend bar chart.

    Reads the saved report A (a ``k``-row file), so the global ordering window
    runs over at most ``k`` rows.
    """
    pairs = chart_series(report_scan(spark, saved_report_a, REPORT_SCHEMAS["top_genre_trends"]),
                         "genre", "bestIncrease")
    w = Window.orderBy(F.desc_nulls_last("bestIncrease"), F.asc("genre"))
    return (pairs.select(F.row_number().over(w).alias("position"), "genre", "bestIncrease")
                 .orderBy("position"))


def catalog_figures(spark: SparkSession, cat: Catalog, out_root: str) -> DataFrame:
    """The figures of the four reports, the ingestion and the quality profile as ``job, label, value`` rows.

    The raw tables are first saved under ``out_root``, so that dumps which only one task can
    unpack are unpacked once and not for every job. The typed tables of the ingestion go there too.
    """
    cat = save_catalog(cat, f"{claim_output_root(spark, out_root)}/raw")
    frames = dict(zip(("top_genre_trends", "top_directors", "top_series_benchmark"), four_reports(cat)))
    figures = [(job, df, F.col(label), value) for (job, df), (label, value) in zip(frames.items(), (
        ("genre", "bestIncrease"), ("primaryName", "avgRating"), ("primaryTitle", "ratingDiff")))]
    figures += [
        ("localization_share", localization.localization_metric_summary(cat), F.col("metric"), "value"),
        ("catalog_ingest", catalog_ingest(spark, cat, f"{out_root}/typed"), F.col("table"), "rowsWritten"),
        ("catalog_quality_profile", catalog_quality_profile(cat), F.concat_ws(".", "table", "column"), "nulls"),
    ]
    rows = [df.select(F.lit(job).alias("job"), label.alias("label"), F.col(value).cast("double").alias("value"))
            for job, df, label, value in figures]
    return reduce(DataFrame.unionByName, rows)
