"""Profiles and summaries on small made-up catalogs; expected values worked out by hand."""

from __future__ import annotations

from reelscope.plans import catalog_io, directors, genres, quality, series
from reelscope.sources.reports import report_csv
from reelscope.sources.schemas import REPORT_SCHEMAS
from tests.catalog_builder import MovieFactory, catalog


def test_quality_profile_counts_every_kind_of_fault(spark):
    ratings = [{"tconst": "a", "averageRating": "7.5", "numVotes": "10"},
               {"tconst": "b", "averageRating": " 8 ", "numVotes": "x"},
               {"tconst": "\tc", "averageRating": "", "numVotes": None},
               {"tconst": None, "averageRating": "abc", "numVotes": "99999999999"},
               {"tconst": "d", "averageRating": " \n", "numVotes": "1\r"}]
    rows = quality.catalog_quality_profile(catalog(spark, title_ratings=ratings)).collect()
    got = {(r["table"], r["column"]): tuple(r)[2:] for r in rows}
    # rows, nulls, blanks, padded, unparsable; a value of blanks only is also padded.
    assert got["title_ratings", "tconst"] == (5, 1, 0, 1, 0)
    assert got["title_ratings", "averageRating"] == (5, 0, 2, 2, 1)
    assert got["title_ratings", "numVotes"][:4] == (5, 1, 0, 1)
    assert got["title_akas", "region"] == (0, 0, 0, 0, 0)


def test_title_counts_per_type_and_year(spark):
    basics = [{"tconst": "a", "titleType": "movie", "startYear": "2000", "genres": "Drama", "isAdult": "0"},
              {"tconst": "b", "titleType": "movie", "startYear": " 2000 ", "isAdult": "1"},
              {"tconst": "c", "titleType": "movie", "startYear": "20x0", "genres": "War", "isAdult": "1"},
              {"tconst": "d"}]
    rows = genres.title_type_year_counts(catalog(spark, title_basics=basics)).collect()
    assert {tuple(r) for r in rows} == {("movie", 2000, 2, 1, 1), ("movie", None, 1, 1, 1), (None, None, 1, 0, 0)}


def test_season_summary(spark):
    numbers = [("1", "1"), ("1", "2"), ("1", "2"), ("1", None), ("1", "x"), (None, "4")]
    episodes = [{"tconst": f"e{i}", "parentTconst": "s", "seasonNumber": s, "episodeNumber": e}
                for i, (s, e) in enumerate(numbers)]
    rows = series.series_season_summary(catalog(spark, title_episode=episodes)).collect()
    assert {tuple(r) for r in rows} == {("s", 1, 5, 3, 2, 2), ("s", None, 1, 1, 4, 1)}


def test_series_by_decade(spark):
    runs = {"s1": ("2001", "2010", "8.0", 100), "s2": ("2005", "2006", "6.0", 30), "s3": ("1999", None, "7.0", 0)}
    cat = catalog(
        spark,
        title_basics=[{"tconst": k, "titleType": "tvSeries", "startYear": a, "endYear": b}
                      for k, (a, b, _, _) in runs.items()],
        title_ratings=[{"tconst": k, "averageRating": r, "numVotes": "5"} for k, (_, _, r, _) in runs.items()],
        title_episode=[{"tconst": f"{k}e{i}", "parentTconst": k} for k, (_, _, _, n) in runs.items() for i in range(n)])
    rows = series.long_running_series_by_decade(cat).collect()
    # s1: 10 episodes a year over 10 years; s2: 15 a year, but only two years; s3 has no episodes.
    assert {tuple(r) for r in rows} == {(2000, 2, 1, 7.0, 12.5), (1990, 1, 0, 7.0, None)}


def test_director_ages_per_decade(spark):
    m = MovieFactory()
    m.add(1999, rating="7.0", directors="d1,d3")
    m.add(2005, rating="7.0", directors="d1,d2")
    m.add(2005, directors="d1")
    people = [{"nconst": "d1", "primaryName": "A", "birthYear": "1970"},
              {"nconst": "d2", "primaryName": "B", "birthYear": "1975"}, {"nconst": "d3", "primaryName": "C"}]
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew, name_basics=people)
    rows = directors.director_age_profile(cat).collect()
    assert {tuple(r) for r in rows} == {(1990, 1, 29, 29, 29.0, 1), (2000, 2, 30, 35, 32.5, 1)}


def test_namesakes_have_their_own_director_stats(spark):
    m = MovieFactory()
    twice = m.add(2000, "Drama", "7.0", directors="p1")
    m.ratings.append({"tconst": twice, "averageRating": "9.0", "numVotes": 1000})
    m.add(2004, "Drama", "8.0", directors="p1")
    m.add(2000, "Drama", "9.0", directors="p2")
    people = [{"nconst": p, "primaryName": "Ann Lee", "birthYear": "1950"} for p in ("p1", "p2")]
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew, name_basics=people)
    rows = directors.director_stats_by_person(cat, min_films=2).collect()
    assert [tuple(r) for r in rows] == [("p1", "Ann Lee", 3, 2, 8.0, 2000, 2004)]


def test_trend_lines(spark):
    m = MovieFactory()
    for year, genre, rating in ((2000, "War", "5.0"), (2001, "War", "6.0"), (2002, "War", "7.0"),
                                (2000, "Drama", "6.0"), (2001, "Drama", "6.0"), (2000, "News", "6.0")):
        m.add(year, genre, rating)
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings)
    rows = genres.genre_rating_trend_fit(cat, min_titles=1).collect()
    got = {(r["genre"], r["years"], round(r["slope"], 6), round(r["intercept"], 3), r["r2"] and round(r["r2"], 6))
           for r in rows}
    # A level line explains no variance, and one year makes no line.
    assert got == {("War", 3, 1.0, -1995.0, 1.0), ("Drama", 2, 0.0, 6.0, None)}


def test_chart_series_keeps_the_order_of_the_report(spark, tmp_path):
    report = [("War", 6.0, "2001-2010", 1.0), ("Drama", 7.0, "1991-2000", 2.0), ("Crime", 6.0, "1981-1990", 1.0)]
    path = str(tmp_path / "report")
    report_csv(spark.createDataFrame(report, REPORT_SCHEMAS["top_genre_trends"]), path)
    rows = catalog_io.genre_trend_chart_series(spark, path).collect()
    assert [tuple(r) for r in rows] == [(1, "Drama", 2.0), (2, "Crime", 1.0), (3, "War", 1.0)]
