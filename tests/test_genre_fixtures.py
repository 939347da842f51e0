"""Genre analytics on small made-up catalogs; expected values were worked out by hand."""

from __future__ import annotations

from reelscope.plans import genres
from tests.catalog_builder import MovieFactory, catalog


def _cat(spark):
    m = MovieFactory()
    m.add(1995, "Drama", "10.0", votes=5000)
    m.add(1999, "Drama,Crime", "8.0", votes=2000)
    m.add(2003, "Crime", "6.5", votes=1000)
    m.add(None, "Drama", "7.0", votes=3000)
    m.add(2005, "drama,,Crime", "5.0", votes=10)
    return m, catalog(spark, title_basics=m.basics, title_ratings=m.ratings + [
        {"tconst": m.basics[1]["tconst"], "averageRating": "9.0", "numVotes": "1500"}])


def test_decade_rollup_and_histogram(spark):
    _, cat = _cat(spark)
    rows = {(r["level"], r["genre"], r["decade"]): (r["movies"], r["avgRating"])
            for r in genres.genre_decade_counts(cat).collect()}
    assert rows[("genre_decade", "Drama", 1990)] == (3, 9.0)
    assert rows[("genre", "Crime", None)] == (4, 7.125)
    # The movie without a year is left out: 1 + 2x2 + 1 + 3 genre rows.
    assert rows[("all", None, None)][0] == 9
    hist = {(r["genre"], r["bin"]): (r["movies"], r["share"]) for r in genres.rating_histogram_by_genre(cat).collect()}
    assert hist[("Drama", 9)][0] == 2 and abs(hist[("Drama", 9)][1] - 2 / 3) < 1e-12
    assert hist[("", 5)] == (1, 1.0)


def test_cooccurrence_and_vocabulary(spark):
    _, cat = _cat(spark)
    pairs = {(r["genreA"], r["genreB"]): (r["titles"], r["jaccard"]) for r in genres.genre_cooccurrence(cat).collect()}
    assert pairs == {("Crime", "Drama"): (1, 0.2), ("Crime", "drama"): (1, 1 / 3)}
    vocab = {r["genre"]: (r["titles"], r["known"]) for r in genres.genre_vocabulary_check(cat).collect()}
    assert vocab == {"Drama": (3, True), "Crime": (3, True), "drama": (1, False), "": (1, False)}


def test_top_titles_keep_best_row_of_repeated_title(spark):
    m, cat = _cat(spark)
    top = [(r["rank"], r["tconst"], r["averageRating"]) for r in
           genres.top_titles_per_genre(cat, k=2).filter("genre = 'Drama'").orderBy("rank").collect()]
    assert top == [(1, m.basics[0]["tconst"], 10.0), (2, m.basics[1]["tconst"], 9.0)]


def test_runtime_quantiles_nearest_rank(spark):
    basics = [{"tconst": f"t{i}", "titleType": "movie", "runtimeMinutes": v}
              for i, v in enumerate(["90", "100", "100", "120", "200", "x", None, " 60"])]
    row = genres.runtime_profile_by_type(catalog(spark, title_basics=basics)).collect()[0]
    assert (row["titles"], row["minRuntime"], row["median"], row["p90"], row["maxRuntime"]) == (6, 60, 100, 200, 200)
    assert abs(row["meanRuntime"] - 670 / 6) < 1e-9
