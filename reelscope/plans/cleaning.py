"""The cleaned, typed forms of the raw catalog tables.

Cleaning keeps every row the analyses may use and only types values: a value
that does not parse becomes NULL and its row stays, so counts still see it
while means ignore it. Null filters on the raw text run before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import list_items, parse_double, parse_int
from reelscope.functions.columns import distinct_items


def clean_titles(title_basics: DataFrame) -> DataFrame:
    """Titles with a key; years parsed, text columns unchanged."""
    return (title_basics.filter(F.col("tconst").isNotNull())
            .select("tconst", "titleType", "primaryTitle",
                    parse_int("startYear").alias("startYear"),
                    parse_int("endYear").alias("endYear"),
                    "genres"))


def clean_ratings(title_ratings: DataFrame) -> DataFrame:
    """Ratings rows with both raw values present, parsed to double and int.

    Repeated rows stay; a malformed value becomes NULL and its row stays.
    """
    return (title_ratings
            .filter(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
            .select("tconst",
                    parse_double("averageRating").alias("averageRating"),
                    parse_int("numVotes").alias("numVotes")))


def usable_ratings(title_ratings: DataFrame) -> DataFrame:
    """One rating per title, from the rows in which rating and votes both parse.

    Of several such rows the one with most votes counts, then the highest rating.
    """
    parsed = title_ratings.select("tconst", parse_double("averageRating").alias("averageRating"),
                                  parse_int("numVotes").alias("numVotes"))
    return (parsed.filter(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
                  .groupBy("tconst").agg(F.max(F.struct("numVotes", "averageRating")).alias("_best"))
                  .select("tconst", "_best.averageRating", "_best.numVotes"))


def crew_lists(title_crew: DataFrame) -> DataFrame:
    """One row per title with its distinct ``directors`` and ``writers`` in listed order."""
    return (title_crew.groupBy("tconst").agg(F.max(F.struct("directors", "writers")).alias("_crew"))
                      .select("tconst", distinct_items("_crew.directors").alias("directors"),
                              distinct_items("_crew.writers").alias("writers")))


def director_credits(title_crew: DataFrame) -> DataFrame:
    """One ``(tconst, director)`` row per listed director, untrimmed, empties kept."""
    return (title_crew.filter(F.col("directors").isNotNull())
            .select("tconst", F.explode(list_items("directors")).alias("director")))


def clean_people(name_basics: DataFrame) -> DataFrame:
    """Named people with parsed birth and death years."""
    return (name_basics.filter(F.col("primaryName").isNotNull())
            .select("nconst", "primaryName",
                    parse_int("birthYear").alias("birthYear"),
                    parse_int("deathYear").alias("deathYear")))


def movies(title_basics: DataFrame, need_year: bool = True, need_genres: bool = True) -> DataFrame:
    """Titles of type exactly ``movie`` (case-sensitive, untrimmed).

    ``need_year`` and ``need_genres`` require the raw start year and genres to
    be non-null, as the analyses do before parsing.
    """
    cond = F.col("tconst").isNotNull() & (F.col("titleType") == "movie")
    if need_year:
        cond = cond & F.col("startYear").isNotNull()
    if need_genres:
        cond = cond & F.col("genres").isNotNull()
    return title_basics.filter(cond)
