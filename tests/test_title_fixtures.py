"""Title tables, forecasts and dump reading on small made-up catalogs; expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from reelscope.plans import feed, localization, series, titles
from reelscope.sources.catalog import load_catalog
from reelscope.sources.schemas import RATING_FEED_SCHEMA, TSV_FILE_NAMES
from reelscope.sources.tsv import tsv_write
from tests.catalog_builder import MovieFactory, catalog

DAY = dt.datetime(2026, 1, 1)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_season_ratings_compare_with_the_season_before(spark):
    cat = catalog(spark,
                  title_episode=[{"tconst": f"e{i}", "parentTconst": "s1", "seasonNumber": season}
                                 for i, season in enumerate(("1", " 1", "3", "x", "4"))],
                  title_ratings=[{"tconst": "e0", "averageRating": "8.0", "numVotes": "10"},
                                 {"tconst": "e2", "averageRating": "7.0", "numVotes": "5"},
                                 {"tconst": "e2", "averageRating": "9.0", "numVotes": "20"},
                                 {"tconst": "e3", "averageRating": "1.0", "numVotes": "20"},
                                 {"tconst": "e4", "averageRating": "7,5", "numVotes": "20"}])
    assert rows(series.series_season_ratings(cat)) == [
        ("s1", 1, 2, 1, 10, 8.0, None, None), ("s1", 3, 1, 1, 20, 9.0, 1, 1.0)]


def test_opportunities_are_movies_a_market_lacks(spark):
    m = MovieFactory()
    a = m.add(rating="9.0", akas=[("fr", "0"), ("fr", "0"), ("US", "1")])
    b = m.add(rating="8.0", akas=[("DE", "0"), ("", "0"), (None, "0")])
    m.add(rating="10.0", votes=999)
    c = m.add(rating="7.0")
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_akas=m.akas)
    got = rows(localization.localization_opportunities(cat, k=2))
    assert [(r[0], r[1], r[2], r[6]) for r in got] == [
        ("DE", 1, a, 1), ("DE", 2, c, 0), ("FR", 1, b, 1), ("FR", 2, c, 0)]


def test_partnerships_against_the_other_movies(spark):
    m = MovieFactory()
    keys = [m.add(rating=r) for r in ("8.0", "6.0", "4.0", "2.0")]
    crew = [("d,d", "w,d"), ("d", "w"), ("d", None), ("x", "w")]
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings,
                  title_crew=[{"tconst": k, "directors": d, "writers": w} for k, (d, w) in zip(keys, crew)],
                  name_basics=[{"nconst": "d", "primaryName": " Ann "}])
    assert rows(titles.creative_partnerships(cat)) == [("d", "w", " Ann ", None, 2, 7.0, 4.0, 3.0)]


def test_works_entered_twice_form_chains_of_years(spark):
    m = MovieFactory()
    first = m.add(1990, title="The  Game", directors="d1")
    second = m.add(1991, title="ＴＨＥ game", directors="d2")
    third = m.add(1992, title=" the GAME", directors="d2,d3")
    m.add(1995, title="The Game", directors="d1")
    m.add(1991, title="The Game", title_type="video", directors="d1")
    for _ in range(2):
        m.add(1991, title="Pilot", title_type="tvEpisode")
    cat = catalog(spark, title_basics=m.basics, title_crew=m.crew)
    assert rows(titles.duplicate_titles(cat)) == [(t, first, 3, True) for t in (first, second, third)]


def test_wide_titles_keep_listed_order_and_have_no_null_lists(spark):
    cat = catalog(spark,
                  title_basics=[{"tconst": "t1", "titleType": "movie", "genres": "War,,Drama,War", "startYear": " 1990"},
                                {"tconst": "t2", "startYear": "19x5"}],
                  title_crew=[{"tconst": "t1", "directors": "b,a,b", "writers": None}],
                  name_basics=[{"nconst": "a", "primaryName": "Ann"}],
                  title_episode=[{"tconst": "t1", "parentTconst": "t2"}],
                  title_akas=[{"titleId": "t1", "region": r, "isOriginalTitle": "0"} for r in ("us", "FR", "", None, "US")])
    one, two = (r.asDict(recursive=True) for r in titles.title_mart(cat).orderBy("tconst").collect())
    assert one["genres"] == ["War", "Drama"] and one["markets"] == ["FR", "US"] and one["startYear"] == 1990
    assert one["directors"] == [{"nconst": "b", "name": None}, {"nconst": "a", "name": "Ann"}]
    assert one["writers"] == [] and one["parentTconst"] == "t2" and one["episodes"] == 0
    assert two["genres"] == two["directors"] == two["markets"] == [] and two["startYear"] is None
    assert two["episodes"] == 1 and two["averageRating"] is None


def test_forecast_follows_common_growth(spark):
    events = [(t * 100 + d, f"t{t}", 5.0, round(1000 * t * 1.01**d), DAY + dt.timedelta(d), DAY + dt.timedelta(d, 60))
              for t in (1, 2, 3) for d in range(40) if t != 3 or d % 9 == 0]
    got = feed.vote_forecast(spark.createDataFrame(events, RATING_FEED_SCHEMA)).collect()
    assert len(got) == 14 + 14 + 2  # t3 has snapshots on days 27 and 36 of the last fourteen
    assert all(abs(r.forecastVotes / r.actualVotes - 1) < 0.005 for r in got)
    assert {(r.tconst, r.lastVotes) for r in got if r.tconst == "t1"} == {("t1", round(1000 * 1.01**25))}


def test_gzip_dumps_read_as_written(spark, tmp_path):
    cat = catalog(spark, title_basics=[{"tconst": "t1", "primaryTitle": '"Open', "genres": ""},
                                       {"tconst": "t2", "primaryTitle": " Été ", "genres": None}])
    for name, table in cat.tables().items():
        tsv_write(table.coalesce(1), f"{tmp_path}/{TSV_FILE_NAMES[name]}.gz", compression="gzip")
    assert rows(load_catalog(spark, str(tmp_path)).title_basics) == rows(cat.title_basics)
