"""Director and people analyses, including report B (top director performance).

Report B ranks prolific directors by their mean movie rating. Directors are
identified the way the catalog prints them - by name, birth year and death
year - and their most frequent genre is pooled over everyone with that name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import list_items, parse_int, round_half_up, span_label
from reelscope.operators.ranking import top_dense_ranks
from reelscope.operators.relational import group_mode
from reelscope.plans.cleaning import clean_people, clean_ratings, director_credits, movies
from reelscope.session import reliable_checkpoint
from reelscope.sources.catalog import Catalog


def director_movies(cat: Catalog, min_votes: int = 1000, older_than: int = 30) -> DataFrame:
    """Movie and director rows with the director's age at release.

    Keeps movies with a raw start year and genres, usable ratings with at
    least ``min_votes`` votes, directors older than ``older_than`` at release
    (an unknown birth year fails) and releases no later than the death year.
    Every join match is a row, so co-directors each get full credit.
    """
    films = movies(cat.title_basics).select(
        "tconst", "primaryTitle", "genres", parse_int("startYear").alias("startYear"))
    rated = clean_ratings(cat.title_ratings).filter(F.col("numVotes") >= min_votes)
    people = clean_people(cat.name_basics)
    rows = (films.join(rated, "tconst")
                 .join(director_credits(cat.title_crew), "tconst")
                 .join(people, F.col("director") == F.col("nconst"))
                 .withColumn("directorAge", F.col("startYear") - F.col("birthYear"))
                 .filter((F.col("directorAge") > older_than)
                         & (F.col("deathYear").isNull() | (F.col("startYear") <= F.col("deathYear")))))
    return rows.select("tconst", "primaryTitle", "genres", "startYear", "averageRating",
                       "numVotes", "director", "primaryName", "birthYear", "deathYear",
                       "directorAge")


def director_stats(rows: DataFrame, min_films: int = 10) -> DataFrame:
    """Film count and rounded mean rating per (name, birth year, death year)."""
    return (rows.groupBy("primaryName", "birthYear", "deathYear")
                .agg(F.count(F.lit(1)).alias("filmCount"),
                     round_half_up(F.avg("averageRating")).alias("avgRating"))
                .filter(F.col("filmCount") >= min_films))


def director_top_genre(rows: DataFrame) -> DataFrame:
    """Most frequent genre item per director name (namesakes pooled), ties to the lowest."""
    items = rows.select("primaryName", F.explode(list_items("genres")).alias("genre"))
    return group_mode(items, "primaryName", "genre", "genre", "genreCount")


def top_directors(cat: Catalog, min_votes: int = 1000, older_than: int = 30,
                  min_films: int = 10, ranks: int = 5, rows: DataFrame | None = None) -> DataFrame:
    """Report B: directors whose rounded mean rating is among the top distinct values.

    The qualifying movie-director rows feed two branches (statistics and main
    genre); a caller may pass them already persisted or checkpointed as
    ``rows`` so the joins run once.
    """
    if rows is None:
        rows = director_movies(cat, min_votes, older_than)
    stats = director_stats(rows, min_films)
    genres = director_top_genre(rows).select(
        "primaryName", F.col("genre").alias("mostPopularGenre"))
    joined = (stats.join(genres, "primaryName", "left")
                   .withColumn("lifeSpan", span_label("birthYear", "deathYear",
                                                      F.col("deathYear").isNull(), "alive")))
    best = top_dense_ranks(joined, "avgRating", ranks)
    return (best.select("primaryName", "avgRating", "filmCount", "mostPopularGenre", "lifeSpan")
                .orderBy(F.desc("avgRating"), "primaryName", "lifeSpan"))


def director_stats_by_person(cat: Catalog, min_votes: int = 1000, older_than: int = 30,
                             min_films: int = 10) -> DataFrame:
    """Prolific directors grouped by person key, with distinct titles and career span."""
    rows = director_movies(cat, min_votes, older_than)
    # A person key has one name, so grouping by both keeps one row per key.
    return (rows.groupBy("director", "primaryName")
                .agg(F.count(F.lit(1)).alias("filmCount"),
                     F.count_distinct("tconst").alias("distinctTitles"),
                     round_half_up(F.avg("averageRating")).alias("avgRating"),
                     F.min("startYear").alias("firstYear"),
                     F.max("startYear").alias("lastYear"))
                .filter(F.col("filmCount") >= min_films))


def namesake_people(cat: Catalog) -> DataFrame:
    """Names (trimmed, lower-cased) held by at least two person keys."""
    named = cat.name_basics.filter(F.col("primaryName").isNotNull())
    key = F.lower(F.trim(F.col("primaryName")))
    return (named.groupBy(key.alias("nameKey"))
                 .agg(F.count_distinct("nconst").alias("people"),
                      F.count_distinct("primaryName").alias("spellings"))
                 .filter(F.col("people") >= 2))


def posthumous_releases(cat: Catalog) -> DataFrame:
    """Credited directors' titles that started after the director's death year."""
    titles = (cat.title_basics.select("tconst", "titleType", parse_int("startYear").alias("startYear"))
              .filter(F.col("startYear").isNotNull()))
    dead = (cat.name_basics.select(F.col("nconst").alias("director"),
                                   parse_int("deathYear").alias("deathYear"))
            .filter(F.col("deathYear").isNotNull()))
    credits = director_credits(cat.title_crew).distinct()
    return (credits.join(titles, "tconst").join(dead, "director")
                   .filter(F.col("startYear") > F.col("deathYear"))
                   .select("tconst", "director", "titleType", "startYear", "deathYear",
                           (F.col("startYear") - F.col("deathYear")).alias("yearsAfter")))


def writer_directors(cat: Catalog) -> DataFrame:
    """People who wrote and directed the same title, with the number of such titles."""
    def items(col: str) -> F.Column:
        return F.array_distinct(F.filter(list_items(col), lambda x: x != ""))

    both = (cat.title_crew
            .filter(F.col("directors").isNotNull() & F.col("writers").isNotNull())
            .select(F.explode(F.array_intersect(items("directors"), items("writers"))).alias("nconst")))
    counts = both.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"))
    names = cat.name_basics.select("nconst", "primaryName")
    return counts.join(names, "nconst", "left").select("nconst", "primaryName", "titles")


def director_age_profile(cat: Catalog) -> DataFrame:
    """Ages of directors at release of rated movies, summarised per release decade."""
    films = (movies(cat.title_basics, need_year=False, need_genres=False)
             .select("tconst", parse_int("startYear").alias("startYear"))
             .filter(F.col("startYear").isNotNull()))
    rated = clean_ratings(cat.title_ratings).select("tconst").distinct()
    born = (cat.name_basics.select(F.col("nconst").alias("director"),
                                   parse_int("birthYear").alias("birthYear"))
            .filter(F.col("birthYear").isNotNull()))
    pairs = (films.join(rated, "tconst", "left_semi")
                  .join(director_credits(cat.title_crew), "tconst")
                  .join(born, "director")
                  .select("tconst", "director", "startYear",
                          (F.col("startYear") - F.col("birthYear")).alias("age"))
                  .distinct())
    return (pairs.groupBy((F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade"))
                 .agg(F.count(F.lit(1)).alias("pairs"),
                      F.min("age").alias("minAge"), F.max("age").alias("maxAge"),
                      F.avg("age").alias("meanAge"),
                      F.count_if(F.col("age") <= 30).alias("under30")))


def people_filmography(cat: Catalog) -> DataFrame:
    """Each person's known-for titles resolved against the title table."""
    items = (cat.name_basics.filter(F.col("knownForTitles").isNotNull())
             .select("nconst", F.explode(F.array_distinct(list_items("knownForTitles"))).alias("tconst"))
             .filter(F.col("tconst") != ""))
    titles = cat.title_basics.select("tconst", "titleType", "primaryTitle",
                                     parse_int("startYear").alias("startYear"),
                                     F.lit(True).alias("_found"))
    return (items.join(titles, "tconst", "left")
                 .select("nconst", "tconst", F.coalesce("_found", F.lit(False)).alias("found"),
                         "titleType", "primaryTitle", "startYear"))


def director_genre_specialists(cat: Catalog, min_votes: int = 1000, min_in_genre: int = 5,
                               min_outside: int = 3, margin: float = 0.5) -> DataFrame:
    """Directors who rate clearly better inside one genre than outside it.

    Over rated movies with enough votes, per director key and genre item:
    the mean rating of the director's movies listing the genre and of those
    not listing it. Kept when both sides have enough movies and the inside
    mean exceeds the outside mean by at least ``margin``. Both means come from
    one aggregation per (director, genre) and one per director, so no
    director's movies are paired with each other.
    """
    films = movies(cat.title_basics, need_year=False).select("tconst", "genres")
    rated = (clean_ratings(cat.title_ratings).filter(F.col("numVotes") >= min_votes)
             .select("tconst", "averageRating"))
    rows = (films.join(rated, "tconst").join(director_credits(cat.title_crew), "tconst")
                 .filter(F.col("director") != "")
                 .select("tconst", "director", "averageRating",
                         F.array_distinct(list_items("genres")).alias("gs")))
    totals = rows.groupBy("director").agg(F.count(F.lit(1)).alias("_n"), F.sum("averageRating").alias("_s"),
                                          F.count("averageRating").alias("_k"))
    inside = (rows.select("director", "averageRating", F.explode("gs").alias("genre"))
                  .groupBy("director", "genre")
                  .agg(F.count(F.lit(1)).alias("inGenre"), F.sum("averageRating").alias("_is"),
                       F.count("averageRating").alias("_ik")))
    j = inside.join(totals, "director")
    inside_mean = F.col("_is") / F.col("_ik")
    outside_mean = F.try_divide(F.col("_s") - F.col("_is"), (F.col("_k") - F.col("_ik")).cast("double"))
    out = j.select("director", "genre", "inGenre", (F.col("_n") - F.col("inGenre")).alias("outsideGenre"),
                   round_half_up(inside_mean).alias("genreAvg"),
                   round_half_up(outside_mean).alias("outsideAvg"),
                   round_half_up(inside_mean - outside_mean).alias("lift"))
    return out.filter((F.col("inGenre") >= min_in_genre) & (F.col("outsideGenre") >= min_outside)
                      & (F.col("lift") >= margin))


def _draws(batches: Iterator[pa.RecordBatch], resamples: int) -> Iterator[tuple[dict, np.ndarray]]:
    """Each director with the score of every resample, in hundredths.

    How often each distinct rating is drawn follows a multinomial distribution, so
    long filmographies cost no more than short ones.
    """
    for batch in batches:
        for row in batch.to_pylist():
            values, counts = np.unique(row["ratings"], return_counts=True)
            drawn = np.random.default_rng(row["seed"] & (2**63 - 1)).multinomial(counts.sum(), counts / counts.sum(), resamples)
            # Half-up, after the noise of summing doubles is rounded away.
            yield row, np.floor(np.round(drawn @ values / counts.sum() * 100, 7) + 0.5).astype(np.int64)


def director_rank_confidence(cat: Catalog, ranks: int = 5, resamples: int = 10_000, seed: int = 17) -> DataFrame:
    """How sure report B's ranking is: the chance that each prolific director stays among the top.

    The rated movies of every director are drawn again with replacement, many times over. In
    each resample, the directors with the ``ranks`` highest distinct mean ratings are in the
    top. ``low`` and ``high`` enclose 95% of a director's means. Directors are dealt over
    all tasks, which draw the same numbers twice: first to find what the top takes in
    each resample, then to count who reaches it. The same seed gives the same rows.
    """
    identity = ["primaryName", "birthYear", "deathYear"]
    directors = reliable_checkpoint(
        director_movies(cat).groupBy(*identity)
        .agg(F.count("*").alias("filmCount"), round_half_up(F.avg("averageRating")).alias("avgRating"),
             F.array_sort(F.collect_list("averageRating")).alias("ratings"))
        .filter((F.col("filmCount") >= 10) & (F.size("ratings") > 0))
        .withColumn("seed", F.xxhash64(*identity, F.lit(seed))))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((resamples, ranks), -1)
        for _, scores in _draws(batches, resamples):
            new = np.where((top == scores[:, None]).any(axis=1), -1, scores)
            top = np.sort(np.column_stack([top, new]), axis=1)[:, 1:]
        yield pa.RecordBatch.from_pydict({"resample": np.repeat(np.arange(resamples), ranks), "score": top.ravel()})

    highest = F.slice(F.reverse(F.array_sort(F.collect_set("score"))), 1, ranks)
    needed = (directors.mapInArrow(best, "resample bigint, score bigint").filter("score >= 0").groupBy("resample")
                       .agg(F.array_min(highest).alias("needed")).orderBy("resample").toArrow()["needed"].to_numpy())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, scores in _draws(batches, resamples):
            low, high = np.quantile(scores, [0.025, 0.975]) / 100
            yield pa.RecordBatch.from_pylist([{**{c: row[c] for c in [*identity, "filmCount", "avgRating"]},
                                               "topChance": float((scores >= needed).mean()), "low": low, "high": high}], schema)

    schema = pa.schema([("primaryName", pa.string()), ("birthYear", pa.int32()), ("deathYear", pa.int32()),
                        ("filmCount", pa.int64()), *[(c, pa.float64()) for c in ("avgRating", "topChance", "low", "high")]])
    return directors.mapInArrow(judge, "primaryName string, birthYear int, deathYear int, filmCount bigint, "
                                       "avgRating double, topChance double, low double, high double")
