"""Checks for queries whose results are approximate, sampled or written out."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from reelscope import jobs
from reelscope.plans import directors, genres, localization
from reelscope.sources.catalog import load_catalog


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_quartiles_within_rank_error(spark, folder):
    rows = genres.movie_genres(load_catalog(spark, folder), 0).filter("averageRating IS NOT NULL").collect()
    pop = defaultdict(list)
    for r in rows:
        pop[r["genre"]].append(r["averageRating"])
    for r in jobs.approx_rating_quantiles_by_genre(spark, folder).collect():
        values = sorted(pop[r["genre"]])
        n = len(values)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_directors_within_five_percent(spark, folder):
    basics = pd.read_parquet(os.path.join(folder, "title_basics.parquet"))
    crew = pd.read_parquet(os.path.join(folder, "title_crew.parquet"))
    m = basics.dropna(subset=["genres"]).merge(crew.dropna(subset=["directors"]), on="tconst")
    exact = defaultdict(set)
    for gs, ds in zip(m["genres"], m["directors"]):
        for g in gs.split(","):
            exact[g] |= {d for d in ds.split(",") if d}
    for r in jobs.approx_distinct_directors_by_genre(spark, folder).collect():
        true = len(exact.get(r["genre"], ()))
        assert abs(r["directorsApprox"] - true) <= max(1, 0.05 * true)


def test_feed_heavy_titles_thresholds(spark, folder):
    f = pd.read_parquet(os.path.join(folder, "rating_feed.parquet"))
    counts = Counter(f["tconst"])
    n = len(f)
    got = {r["tconst"]: r["rowsApprox"] for r in jobs.feed_heavy_titles(spark, folder).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(c - counts[t]) <= 0.001 * n for t, c in got.items())


def test_stratified_sample_bounds_and_determinism(spark, folder):
    basics = pd.read_parquet(os.path.join(folder, "title_basics.parquet"))
    sizes = Counter(basics["titleType"])
    a = jobs.stratified_title_sample(spark, folder).collect()
    b = jobs.stratified_title_sample(spark, folder).collect()
    assert sorted(a) == sorted(b)
    keys = [r["tconst"] for r in a]
    assert len(keys) == len(set(keys))
    per = Counter(r["titleType"] for r in a)
    for t, n in sizes.items():
        assert per[t] >= 1
        assert abs(per[t] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tsv_round_trip_is_exact(spark, data_root, scale):
    for r in jobs.catalog_tsv_roundtrip(spark, os.path.join(data_root, scale)).collect():
        assert r["rowsChanged"] == 0 and r["rowsReadBack"] == r["rowsWritten"], r


def test_report_export_reads_back_every_row(spark, data_root):
    rows = jobs.report_export(spark, os.path.join(data_root, "sf0.1")).collect()
    assert {r["report"] for r in rows} == {"top_genre_trends", "top_directors", "top_tv_series",
                                           "localization_summary"}
    assert all(r["rowsWritten"] == r["rowsReadBack"] for r in rows)
    assert {r["report"]: r["rowsWritten"] for r in rows}["localization_summary"] == 1


def test_reports_entry_prints_in_order(spark, data_root, capsys):
    rows = jobs.catalog_reports_entry(spark, os.path.join(data_root, "sf0.1")).collect()
    out = capsys.readouterr().out
    headings = [r["heading"] for r in sorted(rows, key=lambda r: r["ordinal"])]
    assert headings == ["Top Genre Trend Opportunities", "Top Director Performance",
                        "Top TV Series Benchmarking", "French Localization Insight"]
    assert [out.index(h) for h in headings] == sorted(out.index(h) for h in headings)


def test_rating_model_beats_mean_on_holdout(spark, folder):
    scored = jobs.rating_model_from_metadata(spark, folder).toPandas()
    assert scored["prediction"].between(1, 10).all()
    train, test = scored[~scored["heldOut"]], scored[scored["heldOut"]]
    model = ((test["prediction"] - test["label"]) ** 2).mean() ** 0.5
    base = ((train["label"].mean() - test["label"]) ** 2).mean() ** 0.5
    assert model <= 0.97 * base
    held = scored["tconst"].str.replace(r"\D", "", regex=True).astype(int) % 5 == 0
    assert (held == scored["heldOut"]).all()


def test_ingest_counts(spark, data_root):
    rows = {r["table"]: r for r in jobs.catalog_ingest(spark, os.path.join(data_root, "odd")).collect()}
    assert rows["title_episode"]["rowsRead"] == rows["title_episode"]["rowsWritten"]
    assert rows["title_ratings"]["rowsWritten"] <= rows["title_ratings"]["rowsRead"]


def test_results_do_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    cat = load_catalog(spark, folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(directors.top_directors(cat).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(directors.top_directors(cat).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_share_matrix_contains_report_d(spark, data_root):
    cat = load_catalog(spark, os.path.join(data_root, "sf0.1"))
    share = localization.localization_share(cat).collect()[0][0]
    cell = [r for r in localization.localization_share_matrix(cat).collect()
            if r["region"] == "FR" and r["genre"] == "Drama"]
    assert (share is None and not cell) or cell[0]["sharePercentage"] == share


def test_duplicated_akas_leave_report_d_unchanged(spark, data_root):
    cat = load_catalog(spark, os.path.join(data_root, "sf0.01"))
    doubled = cat.replace(title_akas=cat.title_akas.unionAll(cat.title_akas))
    assert (localization.localization_share(cat).collect()
            == localization.localization_share(doubled).collect())


def test_writers_refuse_folders_they_did_not_write(spark, data_root, tmp_path):
    from reelscope.plans import catalog_io

    # A made-up foreign file stands for data the library must not replace.
    (tmp_path / "someone_elses.txt").write_text("keep me")
    cat = load_catalog(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(FileExistsError):
        catalog_io.catalog_ingest(spark, cat, str(tmp_path))
    assert (tmp_path / "someone_elses.txt").read_text() == "keep me"
    fresh = tmp_path / "out"
    first = sorted(catalog_io.catalog_ingest(spark, cat, str(fresh)).collect())
    again = sorted(catalog_io.catalog_ingest(spark, cat, str(fresh)).collect())
    assert first == again


def test_current_ratings_rerun_gives_the_same_table(spark, data_root, tmp_path):
    from reelscope.plans import feed
    from reelscope.sources.catalog import rating_feed

    folder = os.path.join(data_root, "sf0.01")
    cat, events = load_catalog(spark, folder), rating_feed(spark, folder)
    first = sorted(feed.write_current_ratings(cat, events, str(tmp_path)).collect())
    second = sorted(feed.write_current_ratings(cat, events, str(tmp_path)).collect())
    assert first == second and len({r["tconst"] for r in first}) == len(first)


def test_feed_days_ignore_session_time_zone(spark, data_root):
    from reelscope.plans import feed
    from reelscope.sources.catalog import rating_feed

    folder = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = (sorted(feed.ratings_daily_close(rating_feed(spark, folder)).collect()),
               sorted(feed.feed_quality_daily(rating_feed(spark, folder)).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = (sorted(feed.ratings_daily_close(rating_feed(spark, folder)).collect()),
                sorted(feed.feed_quality_daily(rating_feed(spark, folder)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == west


def test_rolling_increase_identity_and_share_range(spark, data_root):
    cat = load_catalog(spark, os.path.join(data_root, "sf0.1"))
    rows = genres.genre_rolling_stats(genres.genre_year_stats(genres.movie_genres(cat))).collect()
    series = defaultdict(list)
    for r in rows:
        series[r["genre"]].append(r)
    checked = 0
    for g, rs in series.items():
        rs.sort(key=lambda r: (r["startYear"] is not None, r["startYear"]))
        x = [r["yearAvgRating"] for r in rs]
        if any(v is None for v in x):
            continue
        for n in range(10, len(rs)):
            assert abs(rs[n]["ratingIncrease"] - (x[n] - x[n - 10]) / 10) < 1e-9
            checked += 1
    assert checked > 0
    share = localization.localization_share(cat).collect()[0][0]
    assert share is None or 0 <= share <= 100
