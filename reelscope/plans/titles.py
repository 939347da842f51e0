"""Title-level tables: works entered twice, creative partnerships and the wide title table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions import parse_int, round_half_up
from reelscope.functions.columns import distinct_items
from reelscope.plans.cleaning import crew_lists, usable_ratings
from reelscope.plans.localization import normalized_title
from reelscope.session import claim_output_root
from reelscope.sources.catalog import Catalog


def _names(cat: Catalog, key: str, name: str) -> DataFrame:
    return (cat.name_basics.groupBy(F.col("nconst").alias(key)).agg(F.min("primaryName").alias(name)))


def duplicate_titles(cat: Catalog) -> DataFrame:
    """Titles that seem to be entered twice: same type and name, years at most one apart.

    Years that follow each other form one group. Groups are found on the
    distinct years of each name, so a very common name stays small. Episodes
    are left out, since their names repeat by nature.
    """
    name = ["type", "name"]
    titles = (cat.title_basics
              .select("tconst", F.lower(F.trim("titleType")).alias("type"), normalized_title("primaryTitle").alias("name"),
                      parse_int("startYear").alias("year"))
              .filter((F.col("type") != "tvepisode") & (F.col("name") != "") & F.col("year").isNotNull()).distinct())
    years = titles.groupBy(*name, "year").agg(F.count(F.lit(1)).alias("n"), F.min("tconst").alias("first"))
    by_year = Window.partitionBy(*name).orderBy("year")
    gap = F.coalesce(F.col("year") - F.lag("year").over(by_year) > 1, F.lit(False)).cast("int")
    group = Window.partitionBy(*name, "run")
    groups = (years.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_year))
                   .select(*name, "year", F.min("first").over(group).alias("groupId"),
                           F.sum("n").over(group).alias("titles"))
                   .filter(F.col("titles") > 1))
    members = titles.join(groups, [*name, "year"]).select("tconst", "groupId", "titles")
    shared = (members.join(crew_lists(cat.title_crew), "tconst")
                     .select("groupId", "tconst", F.explode("directors").alias("director"))
                     .groupBy("groupId", "director").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                     .select("groupId", F.lit(True).alias("_shared")).distinct())
    return (members.join(shared, "groupId", "left")
                   .select("tconst", "groupId", "titles", F.coalesce("_shared", F.lit(False)).alias("sharedDirector")))


def creative_partnerships(cat: Catalog, min_movies: int = 2) -> DataFrame:
    """Directors and writers with several rated movies together, against the director's other movies.

    The mean without the writer follows from the director's totals less the
    pair's, so no pair is compared with the director's movies one by one.
    """
    films = (cat.title_basics.filter(F.col("titleType") == "movie").select("tconst").distinct()
             .join(usable_ratings(cat.title_ratings), "tconst").join(crew_lists(cat.title_crew), "tconst"))
    directed = films.select(F.explode("directors").alias("director"), "writers", "averageRating")
    totals = directed.groupBy("director").agg(F.count(F.lit(1)).alias("_all"), F.sum("averageRating").alias("_allSum"))
    pairs = (directed.select("director", F.explode("writers").alias("writer"), "averageRating")
                     .filter(F.col("director") != F.col("writer"))
                     .groupBy("director", "writer")
                     .agg(F.count(F.lit(1)).alias("movies"), F.sum("averageRating").alias("_sum"))
                     .filter(F.col("movies") >= min_movies))
    together = F.col("_sum") / F.col("movies")
    apart = F.try_divide(F.col("_allSum") - F.col("_sum"), F.col("_all") - F.col("movies"))
    return (pairs.join(totals, "director")
                 .join(_names(cat, "director", "directorName"), "director", "left")
                 .join(_names(cat, "writer", "writerName"), "writer", "left")
                 .select("director", "writer", "directorName", "writerName", "movies",
                         round_half_up(together).alias("avgRating"), round_half_up(apart).alias("apartRating"),
                         round_half_up(together - apart).alias("lift")))


def title_mart(cat: Catalog) -> DataFrame:
    """One wide, nested row per title: ratings, genres, people, markets and episodes.

    Only keys are shuffled to look up the people; lists are empty, never NULL.
    """
    crew = crew_lists(cat.title_crew)
    listed = None
    for role in ("directors", "writers"):
        rows = crew.select("tconst", F.lit(role).alias("role"), F.posexplode(role).alias("place", "nconst"))
        listed = rows if listed is None else listed.unionByName(rows)
    person = F.struct("place", "nconst", "name")
    people = (listed.join(_names(cat, "nconst", "name"), "nconst", "left").groupBy("tconst")
                    .agg(*[F.sort_array(F.collect_list(F.when(F.col("role") == role, person))).alias(role)
                           for role in ("directors", "writers")]))
    region = F.upper(F.trim("region"))
    markets = (cat.title_akas.filter((F.col("isOriginalTitle") == "0") & (region != ""))
               .groupBy(F.col("titleId").alias("tconst")).agg(F.sort_array(F.collect_set(region)).alias("markets")))
    parents = cat.title_episode.groupBy("tconst").agg(F.min("parentTconst").alias("parentTconst"))
    episodes = (cat.title_episode.groupBy(F.col("parentTconst").alias("tconst"))
                .agg(F.count(F.lit(1)).alias("episodes")))
    wide = cat.title_basics
    for part in (usable_ratings(cat.title_ratings), people, markets, parents, episodes):
        wide = wide.join(part, "tconst", "left")
    nobody = F.array().cast("array<struct<nconst:string,name:string>>")
    nothing = F.array().cast("array<string>")

    def named(role: str) -> Column:
        return F.coalesce(F.transform(role, lambda p: F.struct(p["nconst"].alias("nconst"), p["name"].alias("name"))),
                          nobody).alias(role)

    return wide.select(
        "tconst", "titleType", "primaryTitle",
        *[parse_int(c).alias(c) for c in ("startYear", "endYear", "runtimeMinutes")], "averageRating", "numVotes",
        F.coalesce(distinct_items("genres"), nothing).alias("genres"), named("directors"), named("writers"),
        F.coalesce("markets", nothing).alias("markets"), "parentTconst",
        F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"))


def write_title_mart(cat: Catalog, out_root: str) -> DataFrame:
    """Write the wide title table to ``<out_root>/titles`` and return it as written."""
    spark = cat.title_basics.sparkSession
    path = f"{claim_output_root(spark, out_root)}/titles"
    title_mart(cat).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
