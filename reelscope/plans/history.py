"""The catalog through time, built up from its successive daily dumps.

Each dump holds the whole catalog of its day. Dumps are added one at a time, in
date order, to a log of changes (``operators.changes``); the history of each
title and the movie statistics of every day are kept up from these changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.columns import list_items, parse_double, parse_int
from reelscope.operators.changes import DAY, empty_row, record_changes, recorded_days, write_day

TRACKED = ["titleType", "primaryTitle", "startYear", "endYear", "runtimeMinutes", "genres"]
STATISTICS = ["movies", "rated", "ratingSum", "voteSum"]


def dump_days(dumps: DataFrame) -> list[dt.date]:
    """The days for which there is a dump, oldest first."""
    return [row.dumpDate for row in dumps.select("dumpDate").distinct().orderBy("dumpDate").collect()]


def add_to_history(dump: DataFrame, day: dt.date, path: str) -> None:
    """Add the dump of ``day`` to the title history stored under ``path``.

    Adding a dump twice changes nothing. A dump older than the latest one is
    refused unless it was added before.
    """
    record_changes(dump.select("tconst", *TRACKED), "tconst", path, day)


def title_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per title and unbroken run of dumps that hold it with the same values.

    ``validFrom`` is the day of the run's first dump, ``validTo`` that of the first
    dump after it, NULL while the run lasts. A title that a dump lacks ends its run
    and starts a new one when it returns.
    """
    changes = spark.read.parquet(path).filter("key IS NOT NULL")
    following = F.lead(DAY).over(Window.partitionBy("key").orderBy(DAY))
    return (changes.withColumn("validTo", following).filter("after IS NOT NULL")
                   .select(F.col("key").alias("tconst"), F.col(DAY).alias("validFrom"), "validTo",
                           *[F.col(f"after.{c}").alias(c) for c in TRACKED]))


def catalog_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The titles as the latest dump on or before ``day`` had them."""
    there = (F.col("validFrom") <= F.lit(day)) & (F.col("validTo").isNull() | (F.col("validTo") > F.lit(day)))
    return history.filter(there).select("tconst", *TRACKED)


def qualifying_movies(dump: DataFrame, min_votes: int = 1000) -> DataFrame:
    """What each well-voted movie of a dump adds to the statistics: ``tconst, genres, startYear, rating, votes``."""
    votes = parse_int("numVotes")
    stored = F.col("startYear").isNotNull() & F.col("genres").isNotNull() & F.col("averageRating").isNotNull()
    return (dump.filter((F.col("titleType") == "movie") & stored & (votes >= min_votes))
                .select("tconst", "genres", parse_int("startYear").alias("startYear"),
                        parse_double("averageRating").cast("decimal(18,9)").alias("rating"), votes.alias("votes")))


def _contributions(changes: DataFrame, side: str, sign: int) -> DataFrame:
    """The movies on one side of the changes, one row per genre item, counted with ``sign``."""
    movie = F.col(side)
    return (changes.filter(movie.isNotNull())
                   .select(F.explode(list_items(movie["genres"])).alias("genre"), movie["startYear"].alias("startYear"),
                           F.lit(sign).cast("bigint").alias("movies"),
                           F.when(movie["rating"].isNotNull(), sign).otherwise(0).cast("bigint").alias("rated"),
                           (F.coalesce(movie["rating"], F.lit(0)) * sign).cast("decimal(28,9)").alias("ratingSum"),
                           (movie["votes"].cast("bigint") * sign).alias("voteSum")))


def add_to_genre_stats(dump: DataFrame, day: dt.date, path: str, min_votes: int = 1000) -> None:
    """Bring the statistics per genre and year under ``path`` up to the dump of ``day``.

    The statistics of the dump before are corrected by the movies that were added,
    changed or withdrawn since: old values are taken out, new ones put in. Sums
    are exact decimals, so the result equals a count of the whole dump however
    many changes came before. Adding a dump twice changes nothing.
    """
    spark = dump.sparkSession
    log, statistics = f"{path}/changes", f"{path}/statistics"
    if not record_changes(qualifying_movies(dump, min_votes), "tconst", log, day):
        return
    changes = spark.read.parquet(log).filter(F.col(DAY) == F.lit(day))
    parts = _contributions(changes, "before", -1).unionByName(_contributions(changes, "after", 1))
    earlier = [d for d in recorded_days(spark, log) if d < day]
    if earlier:
        if earlier[-1] not in recorded_days(spark, statistics):
            raise ValueError(f"the statistics of {earlier[-1]} were not finished; add that dump again first")
        before = spark.read.parquet(statistics).filter((F.col(DAY) == F.lit(earlier[-1])) & F.col("genre").isNotNull())
        parts = parts.unionByName(before.select("genre", "startYear", *STATISTICS))
    sums = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in STATISTICS]
    counted = parts.groupBy("genre", "startYear").agg(*sums).filter("movies > 0")
    # A row without a genre marks a day even if it has no movies.
    write_day(counted.unionByName(empty_row(counted)), statistics, day)


def genre_stats_by_dump(spark: SparkSession, path: str, min_titles: int = 500) -> DataFrame:
    """Movie statistics per dump, genre and year, as kept under ``path``.

    ``eligible`` tells whether the genre has ``min_titles`` movies over all years of that dump.
    """
    genre = Window.partitionBy(DAY, "genre")
    return (spark.read.parquet(f"{path}/statistics").filter("genre IS NOT NULL")
                 .withColumn("eligible", F.sum("movies").over(genre) >= min_titles)
                 .select(F.col(DAY).alias("dumpDate"), "genre", "startYear",
                         F.try_divide(F.col("ratingSum").cast("double"), F.col("rated")).alias("yearAvgRating"),
                         F.col("movies").alias("numMovies"), (F.col("voteSum") / F.col("movies")).alias("avgVotes"),
                         "eligible"))
