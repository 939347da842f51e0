"""Declared schemas of the raw catalog tables and the rating feed.

The catalog dumps arrive as text, so every catalog column is declared as a
nullable string and typed later, at the point of use. Columns are always bound
by *name*: a schema handed positionally to a CSV reader silently reads the
wrong columns when a dump adds or reorders fields.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# The six raw catalog tables, in the column order of the public dumps.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "title_basics": _strings(
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres"),
    "title_ratings": _strings("tconst", "averageRating", "numVotes"),
    "title_crew": _strings("tconst", "directors", "writers"),
    "name_basics": _strings(
        "nconst", "primaryName", "birthYear", "deathYear",
        "primaryProfession", "knownForTitles"),
    "title_episode": _strings("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
    "title_akas": _strings(
        "titleId", "ordering", "title", "region", "language", "types",
        "attributes", "isOriginalTitle"),
}

CATALOG_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# File names of the public tab-separated dumps for each table.
TSV_FILE_NAMES: dict[str, str] = {
    "title_basics": "title.basics.tsv",
    "title_ratings": "title.ratings.tsv",
    "title_crew": "title.crew.tsv",
    "name_basics": "name.basics.tsv",
    "title_episode": "title.episode.tsv",
    "title_akas": "title.akas.tsv",
}

# The daily rating feed is delivered typed.
RATING_FEED_SCHEMA = T.StructType([
    T.StructField("eventId", T.LongType(), True),
    T.StructField("tconst", T.StringType(), True),
    T.StructField("averageRating", T.DoubleType(), True),
    T.StructField("numVotes", T.LongType(), True),
    T.StructField("snapshotAt", T.TimestampType(), True),
    T.StructField("receivedAt", T.TimestampType(), True),
])

# Successive dumps of the catalog: titles with their ratings, one row per title and day.
TITLE_DUMPS_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType(), True),
    T.StructField("dumpDate", T.DateType(), True),
    *_strings("titleType", "primaryTitle", "startYear", "endYear", "runtimeMinutes", "genres",
              "averageRating", "numVotes").fields,
])

# Columns that hold numbers in text form, with the type they parse to.
INT_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_basics": ("startYear", "endYear", "runtimeMinutes"),
    "title_ratings": ("numVotes",),
    "name_basics": ("birthYear", "deathYear"),
    "title_episode": ("seasonNumber", "episodeNumber"),
    "title_akas": ("ordering",),
}
DOUBLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_ratings": ("averageRating",),
}

# Typed schemas of the saved reports, used to read them back.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "top_genre_trends": T.StructType([
        T.StructField("genre", T.StringType()),
        T.StructField("allTimeAvgRating", T.DoubleType()),
        T.StructField("bestPeriod", T.StringType()),
        T.StructField("bestIncrease", T.DoubleType()),
    ]),
    "top_directors": T.StructType([
        T.StructField("primaryName", T.StringType()),
        T.StructField("avgRating", T.DoubleType()),
        T.StructField("filmCount", T.LongType()),
        T.StructField("mostPopularGenre", T.StringType()),
        T.StructField("lifeSpan", T.StringType()),
    ]),
    "top_tv_series": T.StructType([
        T.StructField("primaryTitle", T.StringType()),
        T.StructField("runPeriod", T.StringType()),
        T.StructField("avgRating", T.DoubleType()),
        T.StructField("ratingDiff", T.DoubleType()),
    ]),
    "localization_summary": T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]),
}
