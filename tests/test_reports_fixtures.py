"""Hand-worked fixtures for the four reports; expected values were worked out by hand."""

from __future__ import annotations

from reelscope.plans import directors, genres, localization, series
from tests.catalog_builder import MovieFactory, catalog


def test_report_a_rolling_rows_and_forward_period(spark):
    m = MovieFactory()
    m.add(1990, "Action", "5.0")
    m.add(1990, "Action", "7.0")
    m.add(1991, "Action,Drama", "8.0")
    m.add(2005, "Action", "7.0")
    m.add(2005, "Drama", "9.0")
    m.add(2005, "Drama", "9.0")
    for y in range(2000, 2010):
        m.add(y, "War", "5.0")
    m.add(2010, "War", "8.0")
    m.add(2000, "Western", "1.0")
    m.add(2001, "Western", "9.0")
    m.add(2002, "Western", "9.0", votes=999)
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings)
    got = [tuple(r) for r in genres.top_genre_trends(cat, min_titles=3).collect()]
    assert got == [("Action", 7.0, "1991-2000", 1.0),
                   ("Drama", 8.5, "2005-2014", 0.5),
                   ("War", 5.27, "2010-2019", 0.3)]


def test_report_a_tied_increase_takes_earliest_year(spark):
    m = MovieFactory()
    for y, r in [(2000, "4.0"), (2001, "6.0"), (2002, "8.0")]:
        m.add(y, "Crime", r)
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings)
    rows = genres.genre_trends_all(cat, min_titles=1).collect()
    # Increases: 2001: 5 - 4 = 1; 2002: 6 - 5 = 1. The earlier year wins the tie.
    assert rows[0]["bestPeriod"] == "2001-2010" and rows[0]["bestIncrease"] == 1.0


def test_report_b_namesakes_age_and_ties(spark):
    people = [
        {"nconst": "nm1", "primaryName": "Ada", "birthYear": "1950"},
        {"nconst": "nm2", "primaryName": "Bo", "birthYear": "1920", "deathYear": "1990"},
        {"nconst": "nm3", "primaryName": "Cy", "birthYear": "1940"},
        {"nconst": "nm4", "primaryName": "Cy", "birthYear": "1960"},
        {"nconst": "nm5", "primaryName": "Di"},
    ]
    m = MovieFactory()
    m.add(1980, "Drama", "1.0", directors="nm1")
    m.add(1981, "Drama", "8.0", directors="nm1")
    m.add(1990, "Crime,Drama", "9.0", directors="nm1,nm2")
    m.add(1960, "Comedy", "8.0", directors="nm2")
    m.add(1991, "Drama", "1.0", directors="nm2")
    m.add(1980, "War", "7.0", directors="nm3")
    m.add(1985, "War", "7.0", directors="nm3")
    for y in (2000, 2001, 2002):
        m.add(y, "Horror", "5.0", directors="nm4")
    m.add(2000, "Drama", "10.0", directors="nm5")
    m.add(2001, "Drama", "10.0", directors="nm5")
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew,
                  name_basics=people)
    got = [tuple(r) for r in directors.top_directors(cat, min_films=2, ranks=2).collect()]
    assert got == [("Ada", 8.5, 2, "Drama", "1950-alive"),
                   ("Bo", 8.5, 2, "Comedy", "1920-1990"),
                   ("Cy", 7.0, 2, "Horror", "1940-alive")]


def test_report_b_rounded_ties_share_a_rank(spark):
    people = [{"nconst": f"nm{i}", "primaryName": n, "birthYear": "1900"}
              for i, n in enumerate(["P", "Q", "R"], start=1)]
    m = MovieFactory()
    # P averages 7.925 and Q 7.93: both round to 7.93. R is lower.
    for r in ("7.9", "7.95"):
        m.add(2000, "Drama", r, directors="nm1")
    for r in ("7.93", "7.93"):
        m.add(2000, "Drama", r, directors="nm2")
    for r in ("5.0", "5.0"):
        m.add(2000, "Drama", r, directors="nm3")
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew,
                  name_basics=people)
    got = directors.top_directors(cat, min_films=2, ranks=1).collect()
    assert sorted((r["primaryName"], r["avgRating"]) for r in got) == [("P", 7.93), ("Q", 7.93)]


def _series_fixture():
    m = MovieFactory()
    spec = [("Alpha", 2000, 2002, "9.5", 50, 30), ("Beta", 2020, None, "9.0", 2000, 100),
            ("Gamma", 2022, 2024, "9.0", 3000, 45), ("Delta", 2000, 2004, "9.0", 5000, 50),
            ("Epsilon", 2000, 2009, "8.0", 1000, 0), ("Zeta", 2010, 2011, "9.9", 9000, 40),
            ("Eta", 2000, 2005, "2.0", 10, 6), ("Theta", 2025, None, "1.1", 10, 5)]
    episodes = []
    for title, start, end, rating, votes, eps in spec:
        key = m.add(start, "Drama", rating, votes=votes, title_type="tvSeries", end_year=end, title=title)
        episodes += [{"tconst": f"{key}e{i}", "parentTconst": key} for i in range(eps)]
    return m, episodes


def test_report_c_three_populations(spark):
    m, episodes = _series_fixture()
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_episode=episodes)
    got = [tuple(r) for r in series.top_series_benchmark(cat).collect()]
    assert got == [("Alpha", "2000-2002", 9.5, 1.0), ("Beta", "2020-present", 9.0, 0.5),
                   ("Gamma", "2022-present", 9.0, 0.5)]
    profile = series.series_profile(cat)
    leaders = {r["tconst"] for r in series.series_leaders(profile).collect()}
    peers = {r["tconst"] for r in series.series_peers(profile, series.series_leaders(profile)).collect()}
    assert leaders.isdisjoint(peers) and len(peers) == 2


def test_report_c_without_peers_keeps_leaders_with_null_margin(spark):
    m, episodes = _series_fixture()
    keep = {"Alpha", "Beta", "Gamma"}
    basics = [b for b in m.basics if b["primaryTitle"] in keep]
    keys = {b["tconst"] for b in basics}
    cat = catalog(spark, title_basics=basics,
                  title_ratings=[r for r in m.ratings if r["tconst"] in keys],
                  title_episode=[e for e in episodes if e["parentTconst"] in keys])
    got = series.top_series_benchmark(cat).collect()
    assert len(got) == 3 and all(r["ratingDiff"] is None for r in got)


def _localization_fixture(with_dramas=True):
    m = MovieFactory()
    m.add(2000, "Comedy", "6.0", directors="nm1")
    m.add(2000, "Action", "9.0", directors="nm1", akas=[("FR", "0")])
    m.add(2000, "Comedy", "5.9", votes=5, directors="nm2")
    if with_dramas:
        m.add(2000, "Drama", "3.0", directors="nm1", akas=[("FR", "0"), ("FR", "0")])
        m.add(2000, "Crime,Drama", "8.0", directors="nm1,nm2", akas=[("FR", "0")])
        m.add(2000, "Drama", "8.0", directors="nm3", akas=[("FR", "0")])
        m.add(2000, "Drama", "8.0", directors="nm2", akas=[("FR", "1")])
        m.add(2000, "Drama", "8.0", directors="nm2", akas=[("DE", "0")])
    return m


def test_report_d_pairs_and_floor(spark):
    m = _localization_fixture()
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew,
                  title_akas=m.akas)
    assert localization.localization_share(cat).collect()[0][0] == 66.67
    summary = [tuple(r) for r in localization.localization_metric_summary(cat).collect()]
    assert summary == [("dramaPercentage", 66.67)]


def test_report_d_without_dramas_is_one_null_row(spark):
    m = _localization_fixture(with_dramas=False)
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew,
                  title_akas=m.akas)
    rows = localization.localization_share(cat).collect()
    assert len(rows) == 1 and rows[0][0] is None


def test_report_d_genre_substring_excludes_longer_names(spark):
    m = MovieFactory()
    m.add(2000, "Musical", "9.0", directors="nm1", akas=[("FR", "0")])
    m.add(2000, "Comedy", "7.0", directors="nm1")
    m.add(2000, "Music", "8.0", directors="nm1", akas=[("FR", "0")])
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew,
                  title_akas=m.akas)
    # The Musical movie has no floor role ('Music' is inside it) and is not a 'Music' item.
    assert localization.localization_share(cat, genre="Music").collect()[0][0] == 100.0


def test_empty_catalog(spark):
    cat = catalog(spark)
    assert genres.top_genre_trends(cat).count() == 0
    assert directors.top_directors(cat).count() == 0
    assert series.top_series_benchmark(cat).count() == 0
    rows = localization.localization_share(cat).collect()
    assert len(rows) == 1 and rows[0][0] is None
