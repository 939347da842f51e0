"""Series analyses, including report C (TV series benchmarking).

Report C takes the best long-running, high-output series and measures each
against a peer group: other series with enough years and votes whose rating
is well above the mean of all non-leading series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions import (
    default_if_null, parse_int, rate_per_period, round_half_up, span_label, year_difference)
from reelscope.operators.ranking import top_k
from reelscope.operators.relational import (
    global_avg, join_above_mean, join_anti, join_scalar, latest_by_key)
from reelscope.plans.cleaning import clean_ratings, usable_ratings
from reelscope.sources.catalog import Catalog


def series_episode_counts(title_episode: DataFrame) -> DataFrame:
    """Episode rows per parent key (the aggregate runs partially before its shuffle)."""
    return title_episode.groupBy("parentTconst").agg(F.count(F.lit(1)).alias("totalEpisodes"))


def series_profile(cat: Catalog, as_of_year: int = 2024) -> DataFrame:
    """Each rated ``tvSeries`` with its run, rating, votes and episodes per year.

    A missing end year means the series is still running and becomes
    ``as_of_year``. Series without episodes keep a NULL rate.
    """
    series = (cat.title_basics
              .filter((F.col("titleType") == "tvSeries") & F.col("startYear").isNotNull()
                      & F.col("tconst").isNotNull())
              .select("tconst", "primaryTitle",
                      parse_int("startYear").alias("startYear"),
                      default_if_null("endYear", as_of_year).alias("endYear")))
    episodes = series_episode_counts(cat.title_episode)
    rows = (series.join(clean_ratings(cat.title_ratings), "tconst")
                  .join(episodes, F.col("tconst") == F.col("parentTconst"), "left")
                  .withColumn("numYears", year_difference("startYear", "endYear", inclusive=True))
                  .withColumn("avgEpisodesPerYear", rate_per_period("totalEpisodes", "numYears")))
    return rows.select("tconst", "primaryTitle", "startYear", "endYear", "averageRating",
                       "numVotes", "avgEpisodesPerYear", "numYears")


def series_leaders(profile: DataFrame, min_years: int = 3, min_episode_rate: float = 10,
                   k: int = 3) -> DataFrame:
    """The ``k`` best series by rating, episode rate and votes among long, busy ones."""
    eligible = profile.filter((F.col("numYears") >= min_years)
                              & (F.col("avgEpisodesPerYear") >= min_episode_rate))
    order = [F.desc_nulls_last("averageRating"), F.desc_nulls_last("avgEpisodesPerYear"),
             F.desc_nulls_last("numVotes"), F.asc("tconst")]
    return top_k(eligible, order, k).select(
        "tconst", "primaryTitle", "startYear", "endYear", "averageRating", "numVotes",
        "avgEpisodesPerYear")


def series_peers(profile: DataFrame, leaders: DataFrame, min_years: int = 3,
                 min_votes: int = 1000, factor: float = 1.25) -> DataFrame:
    """Non-leaders with enough years and votes rated at least ``factor`` x the
    mean rating of all non-leaders.

    The leaders are ``k`` rows, so the anti join broadcasts them; the baseline
    is a one-row aggregate attached by a broadcast cross join.
    """
    remaining = join_anti(profile, F.broadcast(leaders.select("tconst").distinct()), "tconst")
    strong = join_above_mean(remaining, "averageRating", factor)
    return (strong.filter((F.col("numYears") >= min_years) & (F.col("numVotes") >= min_votes))
                  .select("tconst", "primaryTitle", "averageRating", "numVotes", "numYears"))


def top_series_benchmark(cat: Catalog, as_of_year: int = 2024, min_years: int = 3,
                         min_episode_rate: float = 10, k: int = 3, min_votes: int = 1000,
                         factor: float = 1.25, profile: DataFrame | None = None) -> DataFrame:
    """Report C: each leader's run, rating and margin over the peers' mean rating.

    The series profile feeds three branches (leaders, baseline, peers); a
    caller may pass it already persisted or checkpointed as ``profile`` so it
    is computed once.
    """
    if profile is None:
        profile = series_profile(cat, as_of_year)
    leaders = series_leaders(profile, min_years, min_episode_rate, k)
    peers = series_peers(profile, leaders, min_years, min_votes, factor)
    peer_mean = global_avg(peers, "averageRating", "_peerMean")
    run = span_label("startYear", "endYear", F.col("endYear") == as_of_year, "present")
    return (join_scalar(leaders, peer_mean)
            .select("primaryTitle", run.alias("runPeriod"),
                    round_half_up("averageRating").alias("avgRating"),
                    round_half_up(F.col("averageRating") - F.col("_peerMean")).alias("ratingDiff"))
            .orderBy(F.desc("avgRating"), "primaryTitle"))


def best_rating_per_title(cat: Catalog) -> DataFrame:
    """One ratings row per title: most votes, then highest rating, NULLs last."""
    order = [F.col("numVotes").isNotNull().cast("int"),
             F.col("numVotes"),
             F.col("averageRating").isNotNull().cast("int"),
             F.col("averageRating")]
    return latest_by_key(clean_ratings(cat.title_ratings), "tconst", order,
                         ["averageRating", "numVotes"])


def series_catalog_overview(cat: Catalog) -> DataFrame:
    """Every series or mini-series with run, rating, episode and season counts."""
    series = (cat.title_basics
              .filter(F.col("titleType").isin("tvSeries", "tvMiniSeries"))
              .select("tconst", "titleType", "primaryTitle",
                      parse_int("startYear").alias("startYear"),
                      parse_int("endYear").alias("endYear"),
                      F.col("endYear").isNull().alias("running")))
    eps = (cat.title_episode.groupBy("parentTconst")
           .agg(F.count(F.lit(1)).alias("episodes"),
                F.count_distinct(parse_int("seasonNumber")).alias("seasons"))
           .withColumnRenamed("parentTconst", "tconst"))
    return (series.join(best_rating_per_title(cat), "tconst", "left")
                  .join(eps, "tconst", "left")
                  .select("tconst", "titleType", "primaryTitle", "startYear", "endYear", "running",
                          "averageRating", "numVotes",
                          F.coalesce("episodes", F.lit(0)).alias("episodes"),
                          F.coalesce("seasons", F.lit(0)).alias("seasons")))


def series_season_summary(cat: Catalog) -> DataFrame:
    """Per series and parsed season: episodes, numbered episodes and numbering coverage."""
    eps = cat.title_episode.select("parentTconst", parse_int("seasonNumber").alias("season"),
                                   parse_int("episodeNumber").alias("ep"))
    return eps.groupBy("parentTconst", "season").agg(
        F.count(F.lit(1)).alias("episodes"), F.count("ep").alias("numbered"),
        F.max("ep").alias("maxEpisode"), F.count_distinct("ep").alias("distinctNumbers"))


def series_season_ratings(cat: Catalog) -> DataFrame:
    """Mean episode rating of every season with a rated episode, and the change from the season before.

    Each rated episode weighs the same. The window runs over seasons, so a
    long-running daily series brings few rows to its task.
    """
    episodes = (cat.title_episode.select("tconst", "parentTconst", parse_int("seasonNumber").alias("season"))
                                 .filter(F.col("season").isNotNull()))
    seasons = (episodes.join(usable_ratings(cat.title_ratings), "tconst", "left")
                       .groupBy("parentTconst", "season")
                       .agg(F.count(F.lit(1)).alias("episodes"), F.count("averageRating").alias("ratedEpisodes"),
                            F.sum("numVotes").alias("votes"), F.avg("averageRating").alias("_mean"))
                       .filter(F.col("ratedEpisodes") > 0))
    w = Window.partitionBy("parentTconst").orderBy("season")
    return seasons.select("parentTconst", "season", "episodes", "ratedEpisodes", "votes",
                          round_half_up("_mean").alias("avgRating"), F.lag("season").over(w).alias("previousSeason"),
                          round_half_up(F.col("_mean") - F.lag("_mean").over(w)).alias("change"))


def series_episode_gaps(cat: Catalog) -> DataFrame:
    """Seasons whose episode numbering has holes.

    Per series and parsed season with numbered episodes: the highest number,
    the distinct numbers present, and ``missing`` = numbers in 1..max that
    never occur. Numbers below 1 do not count as present. Only seasons with
    ``missing > 0`` are returned. Computed from counts, so a long-running
    daily series never expands into its missing numbers.
    """
    eps = (cat.title_episode
           .select("parentTconst", parse_int("seasonNumber").alias("season"),
                   parse_int("episodeNumber").alias("ep"))
           .filter(F.col("ep").isNotNull()))
    per = eps.groupBy("parentTconst", "season").agg(
        F.max("ep").alias("maxEpisode"),
        F.count_distinct(F.when(F.col("ep") >= 1, F.col("ep"))).alias("presentNumbers"))
    missing = (F.greatest(F.col("maxEpisode"), F.lit(0)) - F.col("presentNumbers")).cast("bigint")
    return (per.withColumn("missing", missing).filter(F.col("missing") > 0)
               .select("parentTconst", "season", "maxEpisode", "presentNumbers", "missing"))


def series_rating_percentile(cat: Catalog, as_of_year: int = 2024) -> DataFrame:
    """Each rated series' rating percentile among all rated series.

    The rank is computed from the rating distribution (distinct ratings and
    their counts, a table bounded by the rating scale), then joined back, so
    no single task has to sort every series.
    """
    prof = series_profile(cat, as_of_year).filter(F.col("averageRating").isNotNull())
    order = [F.col("numVotes").isNotNull().cast("int"), F.col("numVotes"), F.col("averageRating")]
    one = latest_by_key(prof, "tconst", order, ["averageRating"])
    dist = one.groupBy("averageRating").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("averageRating").rowsBetween(Window.unboundedPreceding, -1)
    below = (dist.withColumn("_below", F.coalesce(F.sum("_c").over(w), F.lit(0)))
                 .withColumn("_n", F.sum("_c").over(Window.partitionBy())))
    pr = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_below") / (F.col("_n") - 1))
    return (one.join(below.select("averageRating", pr.alias("percentRank")), "averageRating")
               .select("tconst", "averageRating", "percentRank"))


def long_running_series_by_decade(cat: Catalog, as_of_year: int = 2024, min_years: int = 3,
                                  min_episode_rate: float = 10) -> DataFrame:
    """Report C's series profile summarised by decade of first airing."""
    prof = series_profile(cat, as_of_year).filter(F.col("startYear").isNotNull())
    eligible = (F.col("numYears") >= min_years) & (F.col("avgEpisodesPerYear") >= min_episode_rate)
    return (prof.groupBy((F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade"))
                .agg(F.count(F.lit(1)).alias("series"), F.count_if(eligible).alias("eligible"),
                     F.avg("averageRating").alias("avgRating"),
                     F.avg("avgEpisodesPerYear").alias("avgEpisodesPerYear")))
