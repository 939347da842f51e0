"""Data-quality jobs on small made-up tables; expected values were worked out by hand."""

from __future__ import annotations

from reelscope.plans import localization, quality
from tests.catalog_builder import catalog


def test_rating_quarantine_reasons_in_order(spark):
    # Made-up ratings rows, one per failing check plus a valid one.
    rows = [{"tconst": "t1", "averageRating": None, "numVotes": "x"},
            {"tconst": "t2", "averageRating": "7,5", "numVotes": None},
            {"tconst": "t3", "averageRating": "n/a", "numVotes": "10"},
            {"tconst": "t4", "averageRating": "7.5", "numVotes": "1,204"},
            {"tconst": "t5", "averageRating": "12.7", "numVotes": "-3"},
            {"tconst": "t6", "averageRating": "12.7", "numVotes": "3"},
            {"tconst": "t7", "averageRating": " 8.1 ", "numVotes": " 88"}]
    cat = catalog(spark, title_ratings=rows)
    got = {r["tconst"]: (r["reason"], r["rating"], r["votes"])
           for r in quality.classify_ratings(cat.title_ratings).collect()}
    assert got == {"t1": ("missing_rating", None, None), "t2": ("missing_votes", None, None),
                   "t3": ("bad_rating", None, 10), "t4": ("bad_votes", 7.5, None),
                   "t5": ("bad_votes", 12.7, -3), "t6": ("rating_out_of_range", 12.7, 3),
                   "t7": (None, 8.1, 88)}


def test_conflicting_ratings_count_null_as_a_value(spark):
    rows = [{"tconst": "a", "averageRating": "7.0", "numVotes": "5"},
            {"tconst": "a", "averageRating": "7.0", "numVotes": "5"},
            {"tconst": "b", "averageRating": None, "numVotes": "5"},
            {"tconst": "b", "averageRating": "7.0", "numVotes": "5"},
            {"tconst": "c", "averageRating": "1.0", "numVotes": "1"}]
    got = {r["tconst"]: (r["rows"], r["distinctVersions"], r["conflicting"])
           for r in quality.conflicting_ratings(catalog(spark, title_ratings=rows)).collect()}
    assert got == {"a": (2, 1, False), "b": (2, 2, True)}


def test_life_span_precedence(spark):
    people = [{"nconst": "n1", "birthYear": "19x5", "deathYear": "1800"},
              {"nconst": "n2", "birthYear": "1900", "deathYear": "unknown"},
              {"nconst": "n3", "birthYear": "1900", "deathYear": "1850"},
              {"nconst": "n4", "birthYear": " 1900", "deathYear": "1950"},
              {"nconst": "n5"}]
    got = {r["nconst"]: r["problem"] for r in quality.life_span_anomalies(catalog(spark, name_basics=people)).collect()}
    assert got == {"n1": "bad_birth", "n2": "bad_death", "n3": "death_before_birth"}


def test_title_text_flags(spark):
    titles = [{"tconst": "t1", "titleType": "movie", "primaryTitle": '"Quoted'},
              {"tconst": "t2", "titleType": "movie", "primaryTitle": " padded"},
              {"tconst": "t3", "titleType": "movie", "primaryTitle": "Café"},
              {"tconst": "t4", "titleType": "movie", "primaryTitle": "x" * 201},
              {"tconst": "t5", "titleType": "movie", "primaryTitle": "Plain"}]
    got = {r["tconst"]: (r["length"], r["hasQuote"], r["padded"], r["nonAscii"], r["longText"])
           for r in quality.title_text_issues(catalog(spark, title_basics=titles)).collect()}
    assert got == {"t1": (7, True, False, False, False), "t2": (7, False, True, False, False),
                   "t3": (4, False, False, True, False), "t4": (201, False, False, False, True)}


def test_orphans_and_dangling_keys(spark):
    cat = catalog(spark,
                  title_basics=[{"tconst": "s1", "titleType": "tvSeries"}, {"tconst": "m1", "titleType": "movie"}],
                  title_ratings=[{"tconst": "gone", "averageRating": "5", "numVotes": "1"},
                                 {"tconst": "gone", "averageRating": "6", "numVotes": "1"},
                                 {"tconst": "m1", "averageRating": "6", "numVotes": "1"}],
                  title_episode=[{"tconst": "e1", "parentTconst": "s1"}, {"tconst": "e2", "parentTconst": "m1"},
                                 {"tconst": "e3", "parentTconst": "nope"}],
                  title_crew=[{"tconst": "m1", "directors": "p1,p2,,p2", "writers": "p3"}],
                  name_basics=[{"nconst": "p1", "primaryName": "A"}])
    assert [tuple(r) for r in quality.orphan_ratings(cat).collect()] == [("gone", 2)]
    parents = {r["parentTconst"]: (r["parentType"], r["episodes"]) for r in quality.orphan_episode_parents(cat).collect()}
    assert parents == {"m1": ("movie", 1), "nope": (None, 1)}
    dangling = sorted(tuple(r) for r in quality.dangling_person_refs(cat).collect())
    assert dangling == [("director", "p2", 1), ("writer", "p3", 1)]


def test_akas_dedup_and_region_normalisation(spark):
    akas = [{"titleId": "t1", "ordering": "1", "title": "A", "region": " fr ", "isOriginalTitle": "0"},
            {"titleId": "t1", "ordering": "1", "title": "A", "region": " fr ", "isOriginalTitle": "0"},
            {"titleId": "t1", "ordering": "2", "title": "B", "region": "", "isOriginalTitle": "0"}]
    got = sorted((r["ordering"], r["region"]) for r in localization.akas_dedup(catalog(spark, title_akas=akas)).collect())
    assert got == [(1, "FR"), (2, None)]
