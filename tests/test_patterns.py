"""Rules among crew and genres against counting every set of every movie. All movies are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from reelscope import session
from reelscope.plans import patterns
from tests.catalog_builder import catalog


def test_rules_match_counting_all_sets(spark):
    pick = random.Random(3)
    basics, crew, movies = [], [], []
    for i in range(150):
        genres = pick.choice(["Horror", "Drama,War", "Drama,,Drama", None])
        directors = pick.choice(["nm1", "nm2,nm3", None]) if genres != "Horror" else "nm1"
        kind = "short" if i % 10 == 0 else "movie"
        basics.append({"tconst": f"t{i}", "titleType": kind, "genres": genres})
        if i % 7:
            crew.append({"tconst": f"t{i}", "directors": directors, "writers": "nm1,nm4"})
        if kind == "movie":
            lists = [("genre", genres), *([("director", directors), ("writer", "nm1,nm4")] if i % 7 else [])]
            movies.append({f"{k}:{x}" for k, v in lists for x in (v or "").split(",") if x})
    counts = Counter(s for m in movies for n in range(1, len(m) + 1) for s in combinations(sorted(m), n))
    expected = {}
    for items, n in counts.items():
        for item in items if len(items) > 1 and n >= 10 else ():
            given = tuple(x for x in items if x != item)
            confidence = n / counts[given]
            lift = confidence / (counts[item,] / len(movies))
            if round(lift, 9) > 1:
                expected[",".join(given), item] = (n, pytest.approx(confidence), pytest.approx(lift))
    found = patterns.crew_patterns(catalog(spark, title_basics=basics, title_crew=crew)).collect()
    assert expected and {(r.given, r.expected): (r.movies, r.confidence, r.lift) for r in found} == expected
    assert patterns.crew_patterns(catalog(spark)).count() == 0


def test_unfinished_versions_are_not_read(spark, tmp_path):
    root = str(tmp_path / "table")
    session.publish(spark.range(1), root)
    (tmp_path / "table" / "version-000002").mkdir()  # as a run leaves it that was stopped while writing
    assert session.read_published(spark, root).count() == 1
    assert session.publish(spark.range(3), root).count() == 3
    assert session.read_published(spark, root).count() == 3
