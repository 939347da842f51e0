"""Localization analyses, including report D (localized genre share).

Report D asks, for movies localized in a market (a non-original alternative
title in that region), what share of the genre's movie-director pairs come
from directors whose rated movies outside the genre never fell below a floor.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions import list_items, parse_int, round_half_up
from reelscope.functions.columns import distinct_items
from reelscope.operators.relational import conditional_share, join_scalar, unpivot_metrics
from reelscope.plans.cleaning import clean_ratings, director_credits, movies, usable_ratings
from reelscope.sources.catalog import Catalog


def localized_keys(title_akas: DataFrame, region: str = "FR") -> DataFrame:
    """Distinct title keys with a non-original alternative title in ``region`` (exact match)."""
    return (title_akas.filter((F.col("region") == region) & (F.col("isOriginalTitle") == "0"))
                      .select(F.col("titleId").alias("tconst")).distinct())


def localized_titles(cat: Catalog, region: str = "FR") -> DataFrame:
    """Movie and director rows for rated, genre-tagged movies localized in ``region``.

    A semi join keeps repeated alternative titles from multiplying rows.
    """
    films = (movies(cat.title_basics, need_year=False)
             .join(localized_keys(cat.title_akas, region), "tconst", "left_semi")
             .select("tconst", "primaryTitle", "genres"))
    return (films.join(director_credits(cat.title_crew), "tconst")
                 .join(clean_ratings(cat.title_ratings).select("tconst", "averageRating"), "tconst")
                 .select("tconst", "primaryTitle", "genres", "director", "averageRating"))


def director_rating_floor(cat: Catalog, genre: str = "Drama") -> DataFrame:
    """Each director's lowest rating over rated movies whose genres lack ``genre``.

    The test is a substring test on the whole list, so ``Music`` also excludes
    ``Musical``. Any market counts.
    """
    films = (movies(cat.title_basics, need_year=False)
             .filter(~F.col("genres").contains(genre)).select("tconst"))
    return (films.join(director_credits(cat.title_crew), "tconst")
                 .join(clean_ratings(cat.title_ratings).select("tconst", "averageRating"), "tconst")
                 .groupBy("director").agg(F.min("averageRating").alias("minRating")))


def localized_genre_rows(localized: DataFrame, floors: DataFrame) -> DataFrame:
    """Localized movie-director rows with a floor, one per genre item."""
    return (localized.join(floors, "director")
                     .select("primaryTitle", F.explode(list_items("genres")).alias("genre"),
                             "averageRating", "minRating"))


def localization_share(cat: Catalog, region: str = "FR", genre: str = "Drama",
                       min_floor: float = 6) -> DataFrame:
    """Report D: percent of the genre's localized pairs whose director's floor is at least ``min_floor``.

    Always one row; NULL when no localized pair lists the genre.
    """
    rows = localized_genre_rows(localized_titles(cat, region), director_rating_floor(cat, genre))
    share = conditional_share(F.col("genre") == genre, F.col("minRating") >= min_floor)
    name = f"{genre.lower()}Percentage"
    return rows.agg(round_half_up(share).alias(name))


def localization_metric_summary(cat: Catalog, region: str = "FR", genre: str = "Drama",
                                min_floor: float = 6) -> DataFrame:
    """Report D as ``(metric, value)`` rows."""
    one = localization_share(cat, region, genre, min_floor)
    return unpivot_metrics(one, one.columns)


def localization_share_matrix(cat: Catalog, min_floor: float = 6) -> DataFrame:
    """Report D for every market and every genre item of its localized movies.

    A director's floor depends on the genre, so floors are computed only for
    the (director, genre) pairs that localized movies actually need: each
    needed pair meets the director's lowest rating for each list of genres,
    and the genre test runs on those few rows, however many movies a director has.
    """
    keys = (cat.title_akas
            .filter(F.col("region").isNotNull() & (F.col("region") != "")
                    & (F.col("isOriginalTitle") == "0"))
            .select("region", F.col("titleId").alias("tconst")).distinct())
    films = movies(cat.title_basics, need_year=False).select("tconst", "genres")
    credits = director_credits(cat.title_crew)
    ratings = clean_ratings(cat.title_ratings).select("tconst", "averageRating")
    rated_movie_pairs = films.join(credits, "tconst").join(ratings, "tconst")
    localized = (rated_movie_pairs.join(keys, "tconst")
                 .select("region", "director", F.explode(list_items("genres")).alias("genre")))
    needed = localized.select("director", "genre").distinct()
    lowest = rated_movie_pairs.groupBy("director", "genres").agg(F.min("averageRating").alias("averageRating"))
    floors = (needed.join(lowest, "director")
                    .filter(~F.col("genres").contains(F.col("genre")))
                    .groupBy("director", "genre").agg(F.min("averageRating").alias("minRating")))
    # Pairs whose director has no movie outside the genre drop out, as in report D.
    with_floor = localized.join(floors, ["director", "genre"])
    return (with_floor.groupBy("region", "genre")
            .agg(F.count(F.lit(1)).alias("denominator"),
                 F.count_if(F.col("minRating") >= min_floor).alias("_hits"))
            .select("region", "genre", "denominator",
                    round_half_up(F.lit(100.0) * F.col("_hits") / F.col("denominator"))
                    .alias("sharePercentage")))


def _norm_region() -> F.Column:
    r = F.upper(F.trim(F.col("region")))
    return F.when(r != "", r)


def akas_dedup(cat: Catalog) -> DataFrame:
    """Alternative titles without exact repeats, ordering typed and regions normalised.

    Rows sharing (titleId, ordering) are exact copies, so a plain ``distinct``
    (a hash aggregate on all columns) removes them.
    """
    akas = cat.title_akas.distinct()
    return akas.select("titleId", parse_int("ordering").alias("ordering"), "title",
                       _norm_region().alias("region"), "language", "types", "attributes",
                       "isOriginalTitle")


def _localized_rows(cat: Catalog) -> DataFrame:
    return (cat.title_akas.filter(F.col("isOriginalTitle") == "0")
            .withColumn("region", _norm_region())
            .filter(F.col("region").isNotNull()))


def region_localization_coverage(cat: Catalog) -> DataFrame:
    """Per market: localized alternative-title rows, titles and movies, and the movie share."""
    loc = _localized_rows(cat)
    movie_keys = (cat.title_basics.filter(F.col("titleType") == "movie")
                  .select(F.col("tconst").alias("titleId"), F.lit(True).alias("_movie")).distinct())
    all_movies = movie_keys.agg(F.count(F.lit(1)).alias("_allMovies"))
    per = (loc.join(movie_keys, "titleId", "left")
              .groupBy("region")
              .agg(F.count(F.lit(1)).alias("akaRows"),
                   F.count_distinct("titleId").alias("titles"),
                   F.count_distinct(F.when(F.col("_movie"), F.col("titleId"))).alias("movies")))
    return (per.crossJoin(F.broadcast(all_movies))
               .select("region", "akaRows", "titles", "movies",
                       F.try_divide(F.col("movies").cast("double"), F.col("_allMovies")).alias("movieShare")))


def title_market_reach(cat: Catalog) -> DataFrame:
    """Distinct markets, languages and localized orderings per title."""
    return (_localized_rows(cat).groupBy("titleId")
            .agg(F.count_distinct("region").alias("markets"),
                 F.count_distinct("language").alias("languages"),
                 F.count_distinct("ordering").alias("akaRows")))


@F.arrow_udf(T.StringType())
def nfkc(texts: pa.Array) -> pa.Array:
    """Unicode NFKC normal form of whole Arrow batches (Spark has no built-in)."""
    return pc.utf8_normalize(texts, form="NFKC")


def normalized_title(c: str) -> Column:
    """A title for comparison: NFKC, lower case, trimmed, runs of white space as one blank."""
    folded = F.lower(nfkc(F.col(c)))
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def aka_same_as_primary(cat: Catalog) -> DataFrame:
    """Per market, the share of localized titles equal to the primary title after
    Unicode NFKC normalisation, lower-casing and white-space folding."""
    loc = (_localized_rows(cat).dropDuplicates(["titleId", "ordering"])
           .select("titleId", "region", normalized_title("title").alias("title")))
    titles = cat.title_basics.select(F.col("tconst").alias("titleId"),
                                     normalized_title("primaryTitle").alias("primaryTitle"))
    same = F.col("title") == F.col("primaryTitle")
    return (loc.join(titles, "titleId")
               .groupBy("region")
               .agg(F.count(F.lit(1)).alias("akas"), F.count_if(same).alias("unchanged"))
               .select("region", "akas", "unchanged", (F.col("unchanged") / F.col("akas")).alias("share")))


def director_market_reach(cat: Catalog, min_movies: int = 5) -> DataFrame:
    """For directors with enough movies: movies, localized movies and distinct markets.

    Each count is a distinct count over (director, movie) or (director,
    market) pairs, so no per-director list of markets is ever built.
    """
    films = cat.title_basics.filter(F.col("titleType") == "movie").select("tconst")
    pairs = films.join(director_credits(cat.title_crew), "tconst").select("tconst", "director").distinct()
    loc = _localized_rows(cat).select(F.col("titleId").alias("tconst"), "region").distinct()
    movies_per = pairs.groupBy("director").agg(F.count(F.lit(1)).alias("movies"))
    reach = (pairs.join(loc, "tconst")
                  .groupBy("director")
                  .agg(F.count_distinct("tconst").alias("localizedMovies"),
                       F.count_distinct("region").alias("markets")))
    return (movies_per.filter(F.col("movies") >= min_movies)
                      .join(reach, "director", "left")
                      .select("director", "movies",
                              F.coalesce("localizedMovies", F.lit(0)).alias("localizedMovies"),
                              F.coalesce("markets", F.lit(0)).alias("markets")))


def localization_opportunities(cat: Catalog, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """Per market, the ``k`` best-rated movies with enough votes that have no localized title there.

    Each movie carries the list of its markets and is expanded by the ones it
    lacks, with nothing but its key and what it is ranked by. The rank limit
    applies within each task first, so a market never gathers all movies. Titles are
    looked up for the few movies that are left.
    """
    localized = _localized_rows(cat).select(F.col("titleId").alias("tconst"), "region")
    every = localized.agg(F.collect_set("region").alias("_every"))
    own = localized.groupBy("tconst").agg(F.collect_set("region").alias("_own"))
    names = cat.title_basics.filter(F.col("titleType") == "movie").select("tconst", "primaryTitle").distinct()
    films = (names.select("tconst")
             .join(usable_ratings(cat.title_ratings).filter(F.col("numVotes") >= min_votes), "tconst")
             .join(own, "tconst", "left")
             .withColumn("_own", F.coalesce("_own", F.array().cast("array<string>"))))
    missing = join_scalar(films, every).select(
        F.explode(F.array_except("_every", "_own")).alias("region"), "tconst", "averageRating",
        "numVotes", F.size("_own").cast("bigint").alias("otherMarkets"))
    best_first = Window.partitionBy("region").orderBy(F.desc("averageRating"), F.desc("numVotes"), "tconst")
    return (missing.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
                   .join(names, "tconst").select("region", "rank", "tconst", "primaryTitle", "averageRating", "numVotes", "otherMarkets"))


def market_genre_priorities(cat: Catalog, min_votes: int = 1000) -> DataFrame:
    """How well each genre's localized movies rate in each market, against the genre's movies not localized there.

    The movies elsewhere are those of the whole genre less the market's own, so
    no movie is ever paired with the markets that it lacks. Ratings are summed
    as decimals and give the same means in any order.
    """
    films = (cat.title_basics.filter(F.col("titleType") == "movie").select("tconst", distinct_items("genres").alias("genres"))
             .join(usable_ratings(cat.title_ratings).filter(F.col("numVotes") >= min_votes), "tconst")
             .select("tconst", F.explode("genres").alias("genre"), F.col("averageRating").cast("decimal(18,9)").alias("rating")))
    whole = films.groupBy("genre").agg(F.count("*").alias("all"), F.sum("rating").alias("allSum"))
    markets = _localized_rows(cat).select(F.col("titleId").alias("tconst"), "region").distinct()
    own = films.join(markets, "tconst").groupBy("region", "genre").agg(F.count("*").alias("movies"), F.sum("rating").alias("ownSum"))
    avg = F.col("ownSum").cast("double") / F.col("movies")
    elsewhere = F.try_divide((F.col("allSum") - F.col("ownSum")).cast("double"), F.col("all") - F.col("movies"))
    return own.join(whole, "genre").select("region", "genre", "movies", round_half_up(avg).alias("avgRating"),
                                           round_half_up(elsewhere).alias("elsewhereRating"),
                                           round_half_up(avg - elsewhere).alias("lift"))
