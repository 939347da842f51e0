"""Rating-feed jobs on a tiny made-up feed; expected values were worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from reelscope.plans import feed
from tests.catalog_builder import catalog

D1 = dt.datetime(2026, 1, 1)
H = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def events(spark):
    # Made-up feed rows: (eventId, tconst, rating, votes, snapshotAt, receivedAt).
    rows = [
        (1, "ttX", 5.0, 10, D1, D1 + H),
        (1, "ttX", 5.0, 10, D1, D1 + 2 * DAY),        # redelivery of event 1
        (2, "ttX", 6.0, 12, D1, D1 + 2 * H),          # same day, arrives later: closes day 1
        (3, "ttX", None, 15, D1 + DAY, D1 + DAY + H),  # NULL rating closes day 2
        (4, "ttX", 7.0, 20, D1 + 2 * DAY, D1 + 4 * DAY),  # exactly two days late
        (5, "ttY", 8.0, 100, D1, D1 + 47 * H),        # one hour short of late
        (6, "ttZ", 3.5, None, D1 + 3 * DAY, D1 + 3 * DAY),
    ]
    schema = ("eventId long, tconst string, averageRating double, numVotes long, "
              "snapshotAt timestamp, receivedAt timestamp")
    return spark.createDataFrame(rows, schema)


def test_dedup_keeps_first_arrival(events):
    got = {r["eventId"]: r["receivedAt"] for r in feed.dedup_feed(events).collect()}
    assert len(got) == 6 and got[1] == D1 + H


def test_daily_close_and_change_log(events):
    close = {(r["tconst"], r["day"]): (r["averageRating"], r["numVotes"], r["snapshots"])
             for r in feed.ratings_daily_close(events).collect()}
    d1, d2, d3 = D1.date(), (D1 + DAY).date(), (D1 + 2 * DAY).date()
    assert close[("ttX", d1)] == (6.0, 12, 2)
    assert close[("ttX", d2)] == (None, 15, 1)
    assert close[("ttX", d3)] == (7.0, 20, 1)
    log = [tuple(r) for r in feed.rating_change_log(events).collect()]
    assert log == [("ttX", d3, d1, 6.0, 7.0, 1.0)]


def test_late_arrivals_boundary(events):
    late = feed.ratings_late_arrivals(events).collect()
    assert [(r["eventId"], r["delayHours"]) for r in late] == [(4, 48.0)]


def test_feed_quality_per_day(events):
    days = {r["day"]: r for r in feed.feed_quality_daily(events).collect()}
    d1 = days[D1.date()]
    assert (d1["rows"], d1["events"], d1["redeliveries"], d1["lateEvents"], d1["titles"]) == (4, 3, 1, 0, 2)
    assert days[(D1 + DAY).date()]["nullRating"] == 1
    assert days[(D1 + 2 * DAY).date()]["lateEvents"] == 1


def test_vote_velocity(events):
    got = [tuple(r) for r in feed.vote_velocity_top(events).collect()]
    assert got == [("ttX", 10, 20, 10), ("ttY", 100, 100, 0)]


def test_current_ratings_upsert(spark, events):
    cat = catalog(spark, title_ratings=[
        {"tconst": "ttX", "averageRating": "4.0", "numVotes": "5"},
        {"tconst": "ttZ", "averageRating": "3.0", "numVotes": "1"},
        {"tconst": "ttZ", "averageRating": "2.0", "numVotes": "0"},
        {"tconst": "ttW", "averageRating": "9.0", "numVotes": "x"},
    ])
    got = {r["tconst"]: (r["averageRating"], r["numVotes"], r["source"])
           for r in feed.ratings_current(cat, events).collect()}
    assert got == {"ttX": (7.0, 20, "feed"), "ttY": (8.0, 100, "feed"),
                   "ttZ": (3.5, 1, "feed"), "ttW": (9.0, None, "base")}


def test_a_task_gets_a_bounded_part_of_a_large_feed(spark, monkeypatch):
    monkeypatch.setattr(feed, "EVENTS_PER_TASK", 20)
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    events = spark.range(2000).select(
        F.col("id").alias("eventId"), F.concat(F.lit("tt"), F.col("id") % 500).alias("tconst"), F.lit(7.0).alias("averageRating"),
        F.col("id").alias("numVotes"), F.lit(at).alias("snapshotAt"), F.lit(at).alias("receivedAt"))
    for result, rows in ((feed.dedup_feed(events), 2000), (feed.ratings_daily_close(events), 500)):
        parts = result.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in parts) == rows
        assert len(parts) > 50


@pytest.mark.parametrize("query", [
    pytest.param(feed.vote_velocity_top, id="vote_velocity_top"),
    pytest.param(lambda e: feed.rating_at_checkpoints(e, [dt.date(2026, 1, 2)]), id="rating_at_checkpoints"),
    pytest.param(feed.rating_change_log, id="rating_change_log"),
    pytest.param(lambda e: feed.latest_feed_event(feed.dedup_feed(e)), id="ratings_current_upsert"),
    pytest.param(feed.ratings_daily_close, id="ratings_daily_close"),
    pytest.param(feed.dedup_feed, id="ratings_feed_dedup"),
    pytest.param(feed.ratings_late_arrivals, id="ratings_late_arrivals"),
])
def test_feed_queries_deal_events_into_bounded_parts(spark, events, monkeypatch, query):
    monkeypatch.setattr(feed, "EVENTS_PER_TASK", 1)
    tasks = max(events.count() + 1, spark.sparkContext.defaultParallelism)
    plan = query(events)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(eventId#\d+L?, {tasks}\), REPARTITION_BY_NUM", plan), plan
