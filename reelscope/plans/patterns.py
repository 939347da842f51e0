"""Which people and genres occur together unusually often."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import distinct_items
from reelscope.session import reliable_checkpoint
from reelscope.sources.catalog import Catalog


def movie_items(cat: Catalog) -> DataFrame:
    """``items`` of each movie: its genres, directors and writers, each marked with what it is."""
    def marked(kind: str, column: str) -> F.Column:
        return F.coalesce(F.transform(distinct_items(column), lambda item: F.concat(F.lit(f"{kind}:"), item)),
                          F.array().cast("array<string>"))

    return (cat.title_basics.filter(F.col("titleType") == "movie").join(cat.title_crew, "tconst", "left")
            .select(F.array_distinct(F.concat(marked("genre", "genres"), marked("director", "directors"),
                                              marked("writer", "writers"))).alias("items")))


def crew_patterns(cat: Catalog, min_titles: int = 10) -> DataFrame:
    """Rules "movies with these items also tend to have that one", from all sets on ``min_titles`` movies.

    ``confidence`` is the share of the movies with the given items that have the expected
    one, ``lift`` how much more that is than its share of all movies. Only rules with a lift
    above 1 are returned. Frequent sets come from Spark's FP-growth, which deals
    the movies by item and never lists the sets of a single movie.
    """
    movies = reliable_checkpoint(movie_items(cat))
    total = movies.count()
    # Half a movie less, so that rounding never asks for one more.
    growth = FPGrowth(itemsCol="items", minSupport=min((min_titles - 0.5) / max(total, 1), 1.0), minConfidence=1.0)
    found = growth.fit(movies).freqItemsets.filter(F.col("freq") >= min_titles)
    sets = reliable_checkpoint(found.select(F.array_sort("items").alias("items"), "freq"))
    given = sets.select(F.col("items").alias("given"), F.col("freq").alias("givenMovies"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("expected"), F.col("freq").alias("expectedMovies"))
    rules = (sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("movies"), F.explode("items").alias("expected"))
                 .withColumn("given", F.array_remove("items", F.col("expected"))))
    confidence = F.col("movies") / F.col("givenMovies")
    return (rules.join(given, "given").join(single, "expected")
                 .select(F.array_join("given", ",").alias("given"), "expected", "movies", confidence.alias("confidence"),
                         (confidence / (F.col("expectedMovies") / F.lit(float(total)))).alias("lift"))
                 .filter(F.round("lift", 9) > 1))
