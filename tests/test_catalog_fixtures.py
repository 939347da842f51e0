"""Market, series and people queries on small made-up tables; expected values worked out by hand."""

from __future__ import annotations

from reelscope.plans import directors, localization, series
from tests.catalog_builder import catalog


def test_markets(spark):
    basics = [{"tconst": "m1", "titleType": "movie", "primaryTitle": "Le Film"},
              {"tconst": "m2", "titleType": "movie", "primaryTitle": "Other"},
              {"tconst": "s1", "titleType": "tvSeries", "primaryTitle": "Show"}]
    akas = [{"titleId": "m1", "ordering": "1", "title": "le  FILM", "region": "fr", "language": "fr", "isOriginalTitle": "0"},
            {"titleId": "m1", "ordering": "2", "title": "Der Film", "region": "DE", "isOriginalTitle": "0"},
            {"titleId": "m1", "ordering": "2", "title": "Der Film", "region": "DE", "isOriginalTitle": "0"},
            {"titleId": "m1", "ordering": "3", "title": "Le Film", "region": "FR", "isOriginalTitle": "1"},
            {"titleId": "s1", "ordering": "1", "title": "Show", "region": " FR", "isOriginalTitle": "0"},
            {"titleId": "m2", "ordering": "1", "title": "x", "region": " ", "isOriginalTitle": "0"}]
    crew = [{"tconst": "m1", "directors": "d1"}, {"tconst": "m2", "directors": "d1"}]
    cat = catalog(spark, title_basics=basics, title_akas=akas, title_crew=crew)
    cov = {r["region"]: (r["akaRows"], r["titles"], r["movies"], r["movieShare"])
           for r in localization.region_localization_coverage(cat).collect()}
    assert cov == {"FR": (2, 2, 1, 0.5), "DE": (2, 1, 1, 0.5)}
    reach = {r["titleId"]: (r["markets"], r["languages"], r["akaRows"])
             for r in localization.title_market_reach(cat).collect()}
    assert reach == {"m1": (2, 1, 2), "s1": (1, 0, 1)}
    same = {r["region"]: (r["akas"], r["unchanged"]) for r in localization.aka_same_as_primary(cat).collect()}
    assert same == {"FR": (2, 2), "DE": (1, 0)}
    dm = [tuple(r) for r in localization.director_market_reach(cat, min_movies=2).collect()]
    assert dm == [("d1", 2, 1, 2)]


def test_series_overview_percentile_and_gaps(spark):
    basics = [{"tconst": "s1", "titleType": "tvSeries", "primaryTitle": "A", "startYear": "2000"},
              {"tconst": "s2", "titleType": "tvMiniSeries", "primaryTitle": "B", "startYear": "2001", "endYear": "2001"},
              {"tconst": "s3", "titleType": "tvSeries", "primaryTitle": "C", "startYear": "2002", "endYear": "2010"},
              {"tconst": "s4", "titleType": "tvSeries", "primaryTitle": "D", "startYear": "2003"}]
    ratings = [{"tconst": "s1", "averageRating": "8.0", "numVotes": "10"},
               {"tconst": "s1", "averageRating": "9.0", "numVotes": "5"},
               {"tconst": "s3", "averageRating": "6.0", "numVotes": "1"},
               {"tconst": "s4", "averageRating": "6.0", "numVotes": "2"}]
    episodes = [{"tconst": f"e{i}", "parentTconst": "s1", "seasonNumber": s, "episodeNumber": e}
                for i, (s, e) in enumerate([("1", "1"), ("1", "2"), ("1", "5"), ("2", "1"), (None, None), ("x", "3")])]
    cat = catalog(spark, title_basics=basics, title_ratings=ratings, title_episode=episodes)
    ov = {r["tconst"]: (r["running"], r["averageRating"], r["numVotes"], r["episodes"], r["seasons"])
          for r in series.series_catalog_overview(cat).collect()}
    assert ov == {"s1": (True, 8.0, 10, 6, 2), "s2": (False, None, None, 0, 0),
                  "s3": (False, 6.0, 1, 0, 0), "s4": (True, 6.0, 2, 0, 0)}
    pr = {r["tconst"]: r["percentRank"] for r in series.series_rating_percentile(cat).collect()}
    assert pr == {"s1": 1.0, "s3": 0.0, "s4": 0.0}
    gaps = {tuple(r) for r in series.series_episode_gaps(cat).collect()}
    # Season "x" does not parse, so its episode 3 forms the NULL-season group.
    assert gaps == {("s1", 1, 5, 3, 2), ("s1", None, 3, 1, 2)}


def test_people_queries(spark):
    people = [{"nconst": "p1", "primaryName": "Ann Lee", "deathYear": "1990", "knownForTitles": "t1,t9,t1"},
              {"nconst": "p2", "primaryName": " ann lee"},
              {"nconst": "p3", "primaryName": "Bo"}]
    basics = [{"tconst": "t1", "titleType": "movie", "primaryTitle": "One", "startYear": "1995"},
              {"tconst": "t2", "titleType": "short", "primaryTitle": "Two", "startYear": "1980"}]
    crew = [{"tconst": "t1", "directors": "p1,p3", "writers": "p1,p1"},
            {"tconst": "t2", "directors": "p1", "writers": "p3"}]
    cat = catalog(spark, name_basics=people, title_basics=basics, title_crew=crew)
    names = [tuple(r) for r in directors.namesake_people(cat).collect()]
    assert names == [("ann lee", 2, 2)]
    post = [tuple(r) for r in directors.posthumous_releases(cat).collect()]
    assert post == [("t1", "p1", "movie", 1995, 1990, 5)]
    wd = [tuple(r) for r in directors.writer_directors(cat).collect()]
    assert wd == [("p1", "Ann Lee", 1)]
    films = sorted(tuple(r) for r in directors.people_filmography(cat).collect())
    assert films == [("p1", "t1", True, "movie", "One", 1995), ("p1", "t9", False, None, None, None)]
