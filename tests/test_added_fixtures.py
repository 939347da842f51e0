"""The added catalog queries on small made-up catalogs; expected values worked out by hand."""

from __future__ import annotations

from reelscope.plans import directors, genres
from tests.catalog_builder import MovieFactory, catalog


def test_calendar_decades_do_not_overlap(spark):
    m = MovieFactory()
    for year, rating in ((2000, "5.0"), (2010, "6.0"), (2015, "8.0")):
        m.add(year, "War", rating)
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings)
    got = [tuple(r) for r in genres.genre_trends_calendar_decade(cat, min_titles=1).collect()]
    # 2010: 6 over 2001-2010 against 5 over 1991-2000; 2015: 7 over 2006-2015 against 5 over 1996-2005.
    assert got == [("War", "2006-2015", 5.0, 7.0, 2.0)]


def test_genre_specialists(spark):
    m = MovieFactory()
    for _ in range(5):
        m.add(2000, "Drama", "8.0", directors="d1")
    for _ in range(3):
        m.add(2000, "Comedy", "6.0", directors="d1")
    m.add(2000, "Drama", "9.0", directors="d2")
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew)
    got = [tuple(r) for r in directors.director_genre_specialists(cat).collect()]
    assert got == [("d1", "Drama", 5, 3, 8.0, 6.0, 2.0)]
