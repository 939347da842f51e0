"""Batch analyses of the daily rating feed.

The feed carries many snapshots per title (one blockbuster holds about a tenth
of all rows), redeliveries of the same event and late arrivals. Every per-key
step below is an aggregate with a partial, map-side phase (``min_by`` /
``max_by`` over structs) rather than a window sorted per key, so a hot title
never sends all its rows to one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.ranking import as_of
from reelscope.operators.relational import join_scalar, latest_by_key
from reelscope.plans.series import best_rating_per_title
from reelscope.session import publish, reliable_checkpoint

FEED_COLUMNS = ["eventId", "tconst", "averageRating", "numVotes", "snapshotAt", "receivedAt"]
# A task that sorts so many events takes about 300 MB.
EVENTS_PER_TASK = 500_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def _is_late(arrival: str, grace_days: int) -> Column:
    """Whether an event came ``grace_days`` times 24 hours after the end of its day, or later.

    Counted in exact time, so that clock changes in the session zone move nothing.
    """
    waited = F.unix_micros(arrival) - F.unix_micros("snapshotAt")
    return waited >= F.lit((grace_days + 1) * 86_400_000_000)


def _tasks(feed: DataFrame) -> int:
    """So many tasks that none gets too many events to sort in memory, and no core is idle."""
    return max(feed.count() // EVENTS_PER_TASK + 1, feed.sparkSession.sparkContext.defaultParallelism)


def dedup_feed(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per event: the copy that arrived first, with its values as stored.

    Exact redeliveries are first collapsed by a hash aggregate on all values;
    the remaining variants of an event (rare) are then resolved by earliest
    arrival with ``min_by``. Both aggregates use one shuffle by event, into
    ``tasks`` parts. By default the feed is counted first to see how many it needs;
    0 leaves the number to Spark, for a feed that should not be read twice.
    """
    tasks = _tasks(feed) if tasks is None else tasks
    values = [c for c in FEED_COLUMNS if c != "receivedAt"]
    collapsed = feed.repartition(*([tasks] if tasks else []), "eventId").groupBy(*values).agg(F.min("receivedAt").alias("receivedAt"))
    payload = F.struct(*[F.col(c) for c in FEED_COLUMNS if c != "eventId"])
    return (collapsed.groupBy("eventId")
                     .agg(F.min_by(payload, "receivedAt").alias("_r"))
                     .select("eventId", *[F.col(f"_r.{c}").alias(c)
                                          for c in FEED_COLUMNS if c != "eventId"]))


def latest_feed_event(events: DataFrame) -> DataFrame:
    """Per title, the winning event: latest snapshot, then latest first arrival, then highest id."""
    order = [F.col("snapshotAt"), F.col("receivedAt"), F.col("eventId")]
    return latest_by_key(events, "tconst", order,
                         ["eventId", "averageRating", "numVotes", "snapshotAt", "receivedAt"])


def ratings_daily_close(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per title and UTC snapshot day, the last snapshot received for that day.

    ``tasks`` is as in ``dedup_feed``.
    """
    tasks = _tasks(feed) if tasks is None else tasks
    events = dedup_feed(feed, tasks).withColumn("day", utc_day("snapshotAt"))
    return (events.repartition(*([tasks] if tasks else []), "tconst", "day").groupBy("tconst", "day")
            .agg(F.max_by(F.struct("averageRating", "numVotes"),
                          F.struct("receivedAt", "eventId")).alias("_c"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("tconst", "day", F.col("_c.averageRating").alias("averageRating"),
                    F.col("_c.numVotes").alias("numVotes"), "snapshots"))


def rating_at_checkpoints(feed: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Every title's rating and votes as last known on each of ``dates``.

    ``averageRating`` comes from the title's latest day with a rating, ``ratedOn``,
    and ``numVotes`` from its latest day with votes. Titles without a value by
    then have NULL. The dates may lie outside the feed's period, and repeated ones count once.
    """
    closes = ratings_daily_close(feed)
    known = as_of(closes, "tconst", "day", ["averageRating", "numVotes"], dates, "checkpoint")
    return known.select("tconst", "checkpoint", "averageRating.value", F.col("averageRating.day").alias("ratedOn"),
                        F.col("numVotes.value").alias("numVotes")).withColumnRenamed("value", "averageRating")


def rating_change_log(feed: DataFrame) -> DataFrame:
    """Days on which a title's closing rating differs from its previous non-null close.

    The window runs over daily closes, so a title has at most one row per
    feed day in its partition, however many snapshots it received.
    """
    closes = ratings_daily_close(feed).filter(F.col("averageRating").isNotNull())
    w = Window.partitionBy("tconst").orderBy("day")
    prev = (closes.withColumn("previousDay", F.lag("day").over(w))
                  .withColumn("previousRating", F.lag("averageRating").over(w)))
    return (prev.filter(F.col("previousRating").isNotNull()
                        & (F.col("averageRating") != F.col("previousRating")))
                .select("tconst", "day", "previousDay", "previousRating",
                        F.col("averageRating").alias("newRating"),
                        (F.col("averageRating") - F.col("previousRating")).alias("delta")))


def rating_shifts(closes: DataFrame, days: int = 7, min_ratings: int = 3, least: float = 0.1) -> DataFrame:
    """Days on which a title's rating level moved, from its daily ratings ``tconst, day, averageRating``.

    The level of a day is the mean of the daily ratings of the last ``days`` days; it is
    compared with the mean of the ``days`` before. Both need ``min_ratings`` ratings and must
    differ by ``least``. Of successive daily ratings shifted in one direction, the first is returned.
    """
    title = Window.partitionBy("tconst").orderBy(F.unix_date("day"))
    new, old = title.rangeBetween(1 - days, 0), title.rangeBetween(1 - 2 * days, -days)
    levels = (closes.filter("averageRating IS NOT NULL")
                    .select("tconst", "day", F.avg("averageRating").over(old).alias("oldLevel"),
                            F.avg("averageRating").over(new).alias("newLevel"),
                            F.least(F.count("*").over(old), F.count("*").over(new)).alias("ratings"))
                    .withColumn("shift", F.col("newLevel") - F.col("oldLevel")))
    moved = (F.col("ratings") >= min_ratings) & (F.abs(F.round("shift", 9)) >= least)
    directed = levels.withColumn("direction", F.when(moved, F.signum("shift")).otherwise(0.0))
    before = F.lag("direction", 1, 0.0).over(title)
    return (directed.withColumn("before", before).filter("direction != 0 AND direction != before")
                    .select("tconst", "day", "oldLevel", "newLevel", "shift"))


def ratings_late_arrivals(feed: DataFrame, grace_days: int = 1) -> DataFrame:
    """Events first received at least ``grace_days`` after the end of their snapshot day."""
    events = dedup_feed(feed)
    delay = (F.unix_micros("receivedAt") - F.unix_micros("snapshotAt")) / F.lit(3600.0 * 1e6)
    return (events.filter(_is_late("receivedAt", grace_days))
                  .select("eventId", "tconst", "snapshotAt", "receivedAt", delay.alias("delayHours")))


def feed_quality_daily(feed: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per UTC snapshot day: rows, events, redeliveries, late events, missing values, titles.

    Rows count toward the day of their own snapshot time. Everything is a
    hash aggregate: per (day, event) first, then per day; distinct titles per
    day come from a separate (day, title) aggregate joined on the day.
    """
    rows = feed.withColumn("day", utc_day("snapshotAt"))
    late = _is_late("firstArrival", grace_days)
    per_event = (rows.groupBy("day", "eventId")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.min("receivedAt").alias("firstArrival"),
                      F.min("snapshotAt").alias("snapshotAt"),
                      F.max(F.col("averageRating").isNull().cast("int")).alias("nullRating"),
                      F.max(F.col("numVotes").isNull().cast("int")).alias("nullVotes")))
    per_day = (per_event.groupBy("day")
               .agg(F.sum("copies").alias("rows"),
                    F.count(F.lit(1)).alias("events"),
                    (F.sum("copies") - F.count(F.lit(1))).alias("redeliveries"),
                    F.count_if(late).alias("lateEvents"),
                    F.sum("nullRating").cast("bigint").alias("nullRating"),
                    F.sum("nullVotes").cast("bigint").alias("nullVotes")))
    titles = (rows.select("day", "tconst").distinct()
                  .groupBy("day").agg(F.count(F.lit(1)).alias("titles")))
    return per_day.join(titles, "day").select("day", "rows", "events", "redeliveries", "lateEvents",
                                              "nullRating", "nullVotes", "titles")


def vote_velocity_top(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles whose votes grew most between their first and last snapshot."""
    events = dedup_feed(feed).filter(F.col("numVotes").isNotNull())
    # Earliest and latest by (snapshotAt, receivedAt, eventId).
    when = F.struct("snapshotAt", "receivedAt", "eventId")
    per = (events.groupBy("tconst")
           .agg(F.min_by("numVotes", when).alias("firstVotes"),
                F.max_by("numVotes", when).alias("lastVotes"))
           .withColumn("gain", F.col("lastVotes") - F.col("firstVotes")))
    return per.orderBy(F.desc("gain"), F.asc("tconst")).limit(k)


def vote_forecast(feed: DataFrame, days: int = 14) -> DataFrame:
    """Forecast each title's votes for the last ``days`` days of the feed from the days before.

    Votes are taken to grow at one common rate around a level of each title,
    on a log scale. Both follow from sums per title (least squares), so titles
    with few snapshots profit from all others and a single odd snapshot, such
    as the latest one, has little weight.
    """
    latest = feed.agg(F.max(utc_day("snapshotAt")).alias("_latest"))
    closes = ratings_daily_close(feed).filter(F.col("numVotes").isNotNull())
    daily = reliable_checkpoint(join_scalar(closes, latest).select(
        "tconst", "day", "numVotes", F.date_diff("day", "_latest").cast("double").alias("x"),
        F.log1p(F.greatest("numVotes", F.lit(0))).alias("y")))
    known = (daily.filter(F.col("x") <= -days).groupBy("tconst")
             .agg(F.max_by("numVotes", "day").alias("lastVotes"), F.avg("x").alias("_x"), F.avg("y").alias("_y"),
                  F.covar_pop("x", "y").alias("_xy"), F.var_pop("x").alias("_xx"), F.count(F.lit(1)).alias("_n")))
    rate = known.agg(F.coalesce(F.try_divide(F.sum(F.col("_xy") * F.col("_n")), F.sum(F.col("_xx") * F.col("_n"))),
                                F.lit(0.0)).alias("_rate"))
    expected = F.expm1(F.col("_y") + F.col("_rate") * (F.col("x") - F.col("_x")))
    return (join_scalar(daily.filter(F.col("x") > -days).join(known, "tconst"), rate)
            .select("tconst", "day", F.col("numVotes").alias("actualVotes"), "lastVotes",
                    F.greatest(expected, F.lit(0.0)).alias("forecastVotes")))


def feed_heavy_titles(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least ``min_share`` of all feed rows, with their row counts.

    Counts are exact: a partial count per title before the shuffle is cheap
    and removes any approximation error.
    """
    counts = feed.groupBy("tconst").agg(F.count(F.lit(1)).alias("rowsApprox"))
    total = feed.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
                  .filter(F.col("rowsApprox") >= F.col("_n") * F.lit(min_share))
                  .select("tconst", "rowsApprox", (F.col("rowsApprox") / F.col("_n")).alias("share")))


def merge_current_ratings(base: DataFrame, feed_winners: DataFrame) -> DataFrame:
    """Upsert feed winners into base ratings by title.

    ``base`` holds ``tconst, averageRating, numVotes`` (one row per title);
    ``feed_winners`` the same plus any other columns. A feed row replaces the
    base row, except that a NULL feed value keeps the base value.
    """
    b = base.select("tconst", F.col("averageRating").alias("_bR"),
                    F.col("numVotes").cast("bigint").alias("_bV"))
    f = feed_winners.select("tconst", F.col("averageRating").alias("_fR"),
                            F.col("numVotes").cast("bigint").alias("_fV"),
                            F.lit(True).alias("_inFeed"))
    j = b.join(f, "tconst", "full_outer")
    return j.select("tconst",
                    F.coalesce("_fR", "_bR").alias("averageRating"),
                    F.coalesce("_fV", "_bV").alias("numVotes"),
                    F.when(F.col("_inFeed"), "feed").otherwise("base").alias("source"))


def ratings_current(cat, feed: DataFrame) -> DataFrame:
    """Current rating and votes per title: the latest feed event, else the best base row."""
    base = best_rating_per_title(cat)
    return merge_current_ratings(base, latest_feed_event(dedup_feed(feed)))


def write_current_ratings(cat, feed: DataFrame, out_root: str) -> DataFrame:
    """Write the current ratings as a new version of the table under ``out_root`` and return it as written.

    The table is recomputed from the base ratings and the whole feed, so
    rerunning with the same feed (for example after a failed run) writes the
    same table: no event is lost or applied twice. Until it is complete, readers
    (``session.read_published``) get the version before.
    """
    return publish(ratings_current(cat, feed), out_root)
