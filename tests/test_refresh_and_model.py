"""Daily refresh, saved reports, exact lateness, long chains and the rating model's population."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.operators.graph import connected_components
from reelscope.plans import directors, feed
from reelscope.plans.model import holdout_rmse, rating_model_from_metadata, rating_population
from reelscope.plans.refresh import diff_by_key
from reelscope.sources.catalog import load_catalog
from reelscope.sources.reports import report_csv, report_scan
from tests.catalog_builder import MovieFactory, catalog


def test_saved_report_keeps_padding_and_quotes(spark, tmp_path):
    rows = [(" Ann Lee", 1), ('The "Q" \\ Show ', 2), ("a,b", 3)]
    df = spark.createDataFrame(rows, "name string, n int")
    report_csv(df, str(tmp_path / "report"))
    assert sorted(map(tuple, report_scan(spark, str(tmp_path / "report"), df.schema).collect())) == sorted(rows)


def test_lateness_is_exact_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = (spark.createDataFrame([(1, 47), (2, 48)], "eventId bigint, hours int")
              .select("eventId", F.lit("tt1").alias("tconst"), F.lit(5.0).alias("averageRating"),
                      F.lit(1).cast("bigint").alias("numVotes"),
                      F.timestamp_seconds(F.lit(1772928000)).alias("snapshotAt"),  # 2026-03-08 00:00 UTC
                      F.timestamp_seconds(F.lit(1772928000) + F.col("hours") * 3600).alias("receivedAt")))
        assert [r["eventId"] for r in feed.ratings_late_arrivals(df).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_diff_by_key_counts_repeated_rows(spark):
    schema = "k string, v int"
    old = spark.createDataFrame([("a", 1), ("b", 1), ("c", None), ("d", 1), ("d", 1)], schema)
    new = spark.createDataFrame([("a", 2), ("c", None), ("d", 1), ("e", 1)], schema)
    assert dict(map(tuple, diff_by_key(old, new, ["k"]).collect())) == {
        "a": "update", "b": "delete", "c": "unchanged", "d": "update", "e": "insert"}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1000).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("node"),
                                     F.col("id").alias("group"))
    # Scattered keys, so that neighbours do not have neighbouring labels.
    chain = chain.withColumn("node", F.xxhash64("node"))
    found = connected_components(chain, "group", "node")
    assert found.count() == 1001 and found.select("component").distinct().count() == 1


def test_main_genre_of_a_director(spark):
    m = MovieFactory()
    m.add(2000, "Drama,War", "8.0", directors="nm1")
    m.add(2001, "Drama", "7.0", directors="nm1")
    m.add(2002, "Comedy", "7.0", directors="nm2")
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew, name_basics=[
        {"nconst": "nm1", "primaryName": "Ann", "birthYear": "1950"},
        {"nconst": "nm2", "primaryName": "Bo", "birthYear": "1950"}])
    got = {r[0]: r[1] for r in directors.director_top_genre(directors.director_movies(cat)).collect()}
    assert got["Bo"] == "Comedy" and got["Ann"] in ("Drama", "Drama,War")


def test_rating_model_population_and_quality(spark, data_root):
    cat = load_catalog(spark, os.path.join(data_root, "sf0.01"))
    number = F.expr("try_cast(trim(averageRating) AS double)")
    single = (cat.title_ratings.withColumn("r", number).filter("r IS NOT NULL").groupBy("tconst")
              .agg(F.count_distinct("r").alias("n")).filter("n = 1"))
    movies = cat.title_basics.filter("titleType = 'movie'").select("tconst").distinct()
    assert rating_population(cat).count() == movies.join(single, "tconst", "left_semi").count()
    quality = holdout_rmse(rating_model_from_metadata(cat)).first()
    assert quality["modelRmse"] <= 0.97 * quality["baselineRmse"]


def test_streams_read_a_feed_stored_as_a_folder(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/rating_feed.parquet").repartition(3).write.parquet(f"{tmp_path}/rating_feed.parquet")
    for job in (jobs.ratings_stream_latest, jobs.ratings_stream_weekly_votes):
        assert sorted(map(str, job(spark, source).collect())) == sorted(map(str, job(spark, str(tmp_path)).collect()))
