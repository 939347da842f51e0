"""Genre analyses, including report A (genre trend opportunities).

Report A asks which genres' ratings rose fastest: per genre and year the mean
movie rating is taken, a rolling mean over ten observed year rows is compared
with the ten rows before it, and the genres with the largest single-step rise
are reported.

Plan shape: the selective joins and filters run first, genre lists are
exploded only after the join, and everything after the genre-year aggregate
works on a table bounded by (genres x years), which is tiny at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions import list_items, parse_int, period_label, round_half_up, snap
from reelscope.operators.ranking import rolling_change, top_k, top_per_group
from reelscope.plans.cleaning import clean_ratings, movies
from reelscope.sources.catalog import Catalog

# The 28 genre names of the public catalog vocabulary.
KNOWN_GENRES = (
    "Drama", "Comedy", "Documentary", "Action", "Romance", "Thriller", "Crime",
    "Horror", "Adventure", "Family", "Animation", "Mystery", "Biography",
    "Fantasy", "History", "Music", "Sci-Fi", "Musical", "War", "Sport",
    "Western", "Reality-TV", "Talk-Show", "News", "Game-Show", "Film-Noir",
    "Adult", "Short",
)


def movie_genres(cat: Catalog, min_votes: int = 1000) -> DataFrame:
    """One row per genre item of each rated movie with at least ``min_votes`` votes.

    Movies need a raw start year and genres. Every usable ratings row matches,
    so a title rated twice gives two sets of rows.
    """
    films = movies(cat.title_basics).select(
        "tconst", "genres", parse_int("startYear").alias("startYear"))
    rated = clean_ratings(cat.title_ratings).filter(F.col("numVotes") >= min_votes)
    return (films.join(rated, "tconst")
                 .select("tconst", F.explode(list_items("genres")).alias("genre"),
                         "startYear", "averageRating", "numVotes"))


def genre_year_stats(movie_rows: DataFrame, min_titles: int = 500) -> DataFrame:
    """Per genre and start year: mean rating, row count and mean votes, for
    genres with at least ``min_titles`` rows over all years.

    Support is the sum of the yearly counts, taken with a window over the
    aggregated table instead of a second pass and join over the movie rows.
    """
    yearly = movie_rows.groupBy("genre", "startYear").agg(
        F.avg("averageRating").alias("yearAvgRating"),
        F.count(F.lit(1)).alias("numMovies"),
        F.avg("numVotes").alias("avgVotes"))
    support = F.sum("numMovies").over(Window.partitionBy("genre"))
    return (yearly.withColumn("_support", support)
                  .filter(F.col("_support") >= min_titles)
                  .drop("_support"))


def genre_rolling_stats(year_stats: DataFrame, rows: int = 10) -> DataFrame:
    """Rolling means over ``rows`` year rows per genre and their one-row change."""
    out = rolling_change(year_stats, "genre", F.col("startYear").asc_nulls_first(),
                         "yearAvgRating", rows)
    return out.select("genre", "startYear", "yearAvgRating", "currentRollingAvg",
                      "previousRollingAvg", "ratingIncrease")


def genre_trends_all(cat: Catalog, min_votes: int = 1000, min_titles: int = 500,
                     rows: int = 10) -> DataFrame:
    """Report A for every qualifying genre with at least two year rows."""
    rolling = genre_rolling_stats(
        genre_year_stats(movie_genres(cat, min_votes), min_titles), rows)
    has_prev = F.col("previousRollingAvg").isNotNull()
    # Largest snapped increase wins; the earliest year breaks ties.
    order = F.when(has_prev, F.struct(snap("ratingIncrease").alias("inc"),
                                      (-F.col("startYear")).alias("negYear")))
    best = rolling.groupBy("genre").agg(
        F.avg("yearAvgRating").alias("_allTime"),
        F.max_by(F.struct("startYear", "ratingIncrease"), order).alias("_best"),
        F.count_if(has_prev).alias("_steps"))
    return (best.filter(F.col("_steps") > 0)
                .select("genre",
                        round_half_up("_allTime").alias("allTimeAvgRating"),
                        period_label(F.col("_best.startYear"), rows).alias("bestPeriod"),
                        round_half_up("_best.ratingIncrease").alias("bestIncrease")))


def genre_trends_calendar_decade(cat: Catalog, min_votes: int = 1000, min_titles: int = 500,
                                 span: int = 10) -> DataFrame:
    """Report A read as calendar decades: per genre, the year whose trailing
    ten-year mean of yearly ratings rose most over the ten years before it.

    Frames cover calendar years (missing years add nothing), unlike report A,
    whose frames count observed year rows. Years with no rated year in the
    ten before that are skipped; ties go to the earliest year.
    """
    from reelscope.operators.ranking import rolling_change_by_range

    years = genre_year_stats(movie_genres(cat, min_votes), min_titles).filter(
        F.col("startYear").isNotNull())
    rolling = rolling_change_by_range(years, "genre", "startYear", "yearAvgRating", span)
    has_prev = F.col("previousRollingAvg").isNotNull()
    order = F.when(has_prev, F.struct(snap("ratingIncrease").alias("inc"),
                                      (-F.col("startYear")).alias("negYear")))
    best = rolling.groupBy("genre").agg(
        F.max_by(F.struct("startYear", "ratingIncrease", "currentRollingAvg", "previousRollingAvg"),
                 order).alias("_b"),
        F.count_if(has_prev).alias("_steps"))
    return (best.filter(F.col("_steps") > 0)
                .select("genre",
                        F.concat((F.col("_b.startYear") - F.lit(span - 1)).cast("string"), F.lit("-"),
                                 F.col("_b.startYear").cast("string")).alias("decade"),
                        round_half_up("_b.previousRollingAvg").alias("previousDecadeAvg"),
                        round_half_up("_b.currentRollingAvg").alias("decadeAvg"),
                        round_half_up("_b.ratingIncrease").alias("increase")))


def top_genre_trends(cat: Catalog, min_votes: int = 1000, min_titles: int = 500,
                     rows: int = 10, k: int = 3) -> DataFrame:
    """Report A: the ``k`` genres with the largest rounded best increase."""
    all_genres = genre_trends_all(cat, min_votes, min_titles, rows)
    return top_k(all_genres, [F.desc_nulls_last("bestIncrease"), F.asc("genre")], k)


def genre_rating_trend_fit(cat: Catalog, min_votes: int = 1000, min_titles: int = 500) -> DataFrame:
    """Least-squares line of yearly mean rating on year, per genre.

    Uses the closed-form moments (``regr_*`` aggregates), one pass per genre.
    """
    ys = genre_year_stats(movie_genres(cat, min_votes), min_titles).filter(
        F.col("startYear").isNotNull() & F.col("yearAvgRating").isNotNull())
    y, x = F.col("yearAvgRating"), F.col("startYear").cast("double")
    fit = ys.groupBy("genre").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.var_pop(y).alias("_vy"),
        F.regr_r2(y, x).alias("_r2"))
    return (fit.filter(F.col("years") >= 2)
               .select("genre", "years", "slope", "intercept",
                       F.when(F.col("_vy") > 0, F.coalesce(F.col("_r2"), F.lit(0.0))).alias("r2")))


def top_titles_per_genre(cat: Catalog, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` best-rated well-voted movies within each genre item."""
    rows = movie_genres(cat, min_votes)
    order = [F.desc_nulls_last("averageRating"), F.desc_nulls_last("numVotes"), F.asc("tconst")]
    # A title repeated through repeated ratings rows keeps its best row.
    per_title = top_per_group(rows, ["genre", "tconst"], order, 1, "_r").drop("_r")
    ranked = top_per_group(per_title, "genre", order, k, "rank")
    titles = cat.title_basics.select("tconst", "primaryTitle")
    return (ranked.join(titles, "tconst")
                  .select("genre", "rank", "tconst", "primaryTitle", "averageRating", "numVotes"))


def genre_decade_counts(cat: Catalog) -> DataFrame:
    """Movie rows and mean rating per genre and decade, with genre and grand totals."""
    rows = (movie_genres(cat, 0).filter(F.col("startYear").isNotNull())
            .withColumn("decade", (F.floor(F.col("startYear") / 10) * 10).cast("int")))
    cube = rows.rollup("genre", "decade").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("averageRating").alias("avgRating"),
        F.grouping_id("genre", "decade").alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "genre_decade")
              .when(F.col("_gid") == 1, "genre").otherwise("all"))
    return cube.select(level.alias("level"), "genre", "decade", "movies", "avgRating")


def genre_cooccurrence(cat: Catalog) -> DataFrame:
    """Titles listing both genres of each unordered pair, and the pair's Jaccard index.

    Pairs are formed within one title's list (at most a handful of items), so
    the expansion per row is bounded by the list length, not by any group.
    """
    items = (cat.title_basics.filter(F.col("genres").isNotNull())
             .select(F.array_distinct(F.filter(list_items("genres"), lambda g: g != "")).alias("gs")))
    per_genre = (items.select(F.explode("gs").alias("genre"))
                      .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))
    pairs = (items.select(F.explode("gs").alias("genreA"), "gs")
                  .select("genreA", F.explode("gs").alias("genreB"))
                  .filter(F.col("genreA") < F.col("genreB"))
                  .groupBy("genreA", "genreB").agg(F.count(F.lit(1)).alias("titles")))
    a = per_genre.select(F.col("genre").alias("genreA"), F.col("n").alias("nA"))
    b = per_genre.select(F.col("genre").alias("genreB"), F.col("n").alias("nB"))
    return (pairs.join(a, "genreA").join(b, "genreB")
                 .select("genreA", "genreB", "titles",
                         (F.col("titles") / (F.col("nA") + F.col("nB") - F.col("titles"))).alias("jaccard")))


def rating_histogram_by_genre(cat: Catalog) -> DataFrame:
    """Movie rows per genre in one-point rating bins 1..9 (10.0 falls in bin 9)."""
    rows = movie_genres(cat, 0).filter(F.col("averageRating").isNotNull())
    binned = rows.withColumn("bin", F.least(F.floor("averageRating"), F.lit(9)).cast("int"))
    counts = binned.groupBy("genre", "bin").agg(F.count(F.lit(1)).alias("movies"))
    total = F.sum("movies").over(Window.partitionBy("genre"))
    return counts.select("genre", "bin", "movies", (F.col("movies") / total).alias("share"))


def approx_rating_quantiles_by_genre(cat: Catalog, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of movie ratings per genre (rank error below 1/accuracy)."""
    rows = movie_genres(cat, 0).filter(F.col("averageRating").isNotNull())
    q = F.percentile_approx("averageRating", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("genre", "n", F.col("_q")[0].alias("q25"),
                        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def genre_vocabulary_check(cat: Catalog) -> DataFrame:
    """Every distinct genre item with the titles listing it and whether it is a known name."""
    items = (cat.title_basics.filter(F.col("genres").isNotNull())
             .select("tconst", F.explode(list_items("genres")).alias("genre")))
    return (items.groupBy("genre").agg(F.count_distinct("tconst").alias("titles"))
                 .select("genre", "titles", F.col("genre").isin(*KNOWN_GENRES).alias("known")))


def title_type_year_counts(cat: Catalog) -> DataFrame:
    """Title counts per stored title type and parsed start year."""
    tb = cat.title_basics
    return (tb.groupBy("titleType", parse_int("startYear").alias("startYear"))
              .agg(F.count(F.lit(1)).alias("titles"),
                   F.count("genres").alias("withGenres"),
                   F.count_if(F.col("isAdult") == "1").alias("adult")))


def runtime_profile_by_type(cat: Catalog) -> DataFrame:
    """Exact runtime quantiles (nearest rank) and mean per stored title type.

    Exact nearest-rank quantiles need the runtime distribution, not the rows:
    runtimes are counted per (type, runtime) first - a table bounded by the
    number of distinct runtimes - and the cumulative share is taken over that.
    """
    rt = (cat.title_basics.select("titleType", parse_int("runtimeMinutes").alias("rt"))
          .filter(F.col("rt").isNotNull()))
    dist = rt.groupBy("titleType", "rt").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("titleType")
    cum = F.sum("c").over(w.orderBy("rt").rowsBetween(Window.unboundedPreceding, 0))
    share = (dist.withColumn("_cum", cum).withColumn("_n", F.sum("c").over(w))
                 .withColumn("_share", F.col("_cum") / F.col("_n")))
    return share.groupBy("titleType").agg(
        F.first("_n").alias("titles"),
        F.min("rt").alias("minRuntime"),
        F.min(F.when(F.col("_share") >= 0.5, F.col("rt"))).alias("median"),
        F.min(F.when(F.col("_share") >= 0.9, F.col("rt"))).alias("p90"),
        F.max("rt").alias("maxRuntime"),
        (F.sum(F.col("rt") * F.col("c")) / F.sum("c")).alias("meanRuntime"))


def stratified_title_sample(cat: Catalog, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the titles of each stored title type, at least one each.

    Each row gets a uniform number from a hash of its key and the seed, so the
    sample is deterministic for a seed and independent of the row's other
    values. Rows below ``fraction`` are kept; each type also keeps its row with
    the smallest number, found by a partial aggregation, so no stratum is empty.
    """
    tb = cat.title_basics.select("tconst", "titleType", "primaryTitle", "startYear", "genres")
    u = (F.xxhash64(F.lit(seed), "tconst").bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    scored = tb.withColumn("_u", u)
    chosen = scored.filter(F.col("_u") < fraction).drop("_u")
    # Per type, the smallest number (a hash aggregate); types whose smallest
    # number missed the fraction keep that one row.
    lowest = (scored.groupBy(F.col("titleType").alias("_type")).agg(F.min("_u").alias("_m"))
                    .filter(F.col("_m") >= fraction))
    first_per_type = (scored.join(lowest, F.col("titleType").eqNullSafe(F.col("_type")))
                            .filter(F.col("_u") == F.col("_m"))
                            .select("tconst", "titleType", "primaryTitle", "startYear", "genres"))
    return chosen.unionByName(first_per_type)


def approx_distinct_directors_by_genre(cat: Catalog, rsd: float = 0.02) -> DataFrame:
    """Per genre item over titles joined to their director credits: exact distinct
    titles and approximate distinct non-empty directors (HyperLogLog++).
    """
    from reelscope.plans.cleaning import director_credits

    titles = (cat.title_basics.filter(F.col("genres").isNotNull())
              .select("tconst", "genres"))
    rows = (titles.join(director_credits(cat.title_crew), "tconst")
                  .select("tconst", F.explode(list_items("genres")).alias("genre"), "director"))
    # Counted apart: together, every title would carry a sketch through the shuffle.
    counted = rows.select("genre", "tconst").distinct().groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    sketched = rows.groupBy("genre").agg(
        F.approx_count_distinct(F.when(F.col("director") != "", F.col("director")), rsd).alias("directorsApprox"))
    return counted.join(sketched, "genre")
