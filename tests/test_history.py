"""Histories and running statistics from successive dumps. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from reelscope.operators.changes import recorded_days
from reelscope.plans import history
from reelscope.sources.schemas import TITLE_DUMPS_SCHEMA

DAYS = [dt.date(2026, 4, d) for d in (1, 2, 5, 6)]


def _title(key, day, title="A", genres="Drama", rating="7.0", votes="2000", kind="movie", year="2000"):
    return (key, day, kind, title, year, None, "90", genres, rating, votes)


def _dump(spark, rows):
    return spark.createDataFrame(rows, TITLE_DUMPS_SCHEMA)


def test_runs_end_with_changes_and_gaps(spark):
    path = tempfile.mkdtemp(prefix="history-")
    dumps = [
        [_title("a", DAYS[0]), _title("a", DAYS[0]), _title("b", DAYS[0]), _title("c", DAYS[0], genres=None)],
        [_title("a", DAYS[1], "a"), _title("c", DAYS[1], genres=None, rating="9.9")],
        [_title("a", DAYS[2], "A"), _title("b", DAYS[2]), _title("c", DAYS[2], genres=None)],
        [_title("a", DAYS[3], "A"), _title("b", DAYS[3]), _title("c", DAYS[3], genres=None)],
    ]
    for day, rows in zip(DAYS, dumps):
        history.add_to_history(_dump(spark, rows), day, path)
    found = history.title_history(spark, path)
    expected = [("a", DAYS[0], DAYS[1], "A"), ("a", DAYS[1], DAYS[2], "a"), ("a", DAYS[2], None, "A"),
                ("b", DAYS[0], DAYS[1], "A"), ("b", DAYS[2], None, "A"), ("c", DAYS[0], None, "A")]

    def rows():
        return sorted((tuple(r)[:3] + (r.primaryTitle,) for r in history.title_history(spark, path).collect()), key=str)
    assert rows() == expected
    assert {r.tconst: r.primaryTitle for r in history.catalog_as_of(found, dt.date(2026, 4, 4)).collect()} == {"a": "a", "c": "A"}
    assert history.catalog_as_of(found, dt.date(2026, 3, 31)).count() == 0

    history.add_to_history(_dump(spark, dumps[3]), DAYS[3], path)  # the latest one again
    history.add_to_history(_dump(spark, dumps[0]), DAYS[0], path)  # an old one again
    assert rows() == expected
    with pytest.raises(ValueError):
        history.add_to_history(_dump(spark, dumps[0]), dt.date(2026, 4, 3), path)


def test_unchanged_dumps_are_remembered(spark):
    path = tempfile.mkdtemp(prefix="history-")
    for day in DAYS[:2]:
        history.add_to_history(_dump(spark, [_title("a", day)]), day, path)
    assert recorded_days(spark, path) == DAYS[:2]
    assert history.title_history(spark, path).count() == 1


def test_statistics_equal_a_full_count_of_each_dump(spark):
    pick = random.Random(4)
    path = tempfile.mkdtemp(prefix="genre-stats-")
    dumps = {}
    for day in DAYS:
        dumps[day] = [_title(f"t{i}", day, genres=pick.choice(["Drama", "Drama,Drama", "War,", None]),
                             rating=pick.choice(["7.1", "8.3", "x", None]), votes=pick.choice(["1000", " 5000", "999", "1,204"]),
                             kind=pick.choice(["movie", "movie", "short"]), year=pick.choice(["1999", "19x9"]))
                      for i in range(60) if pick.random() < 0.8]
        history.add_to_genre_stats(_dump(spark, dumps[day]), day, path)
    history.add_to_genre_stats(_dump(spark, dumps[DAYS[-1]]), DAYS[-1], path)
    history.add_to_genre_stats(_dump(spark, dumps[DAYS[1]]), DAYS[1], path)
    found = {(r.dumpDate, r.genre, r.startYear): r for r in history.genre_stats_by_dump(spark, path, min_titles=20).collect()}

    expected: dict = {}
    for day, rows in dumps.items():
        for _, _, kind, _, year, _, _, genres, rating, votes in rows:
            if kind == "movie" and None not in (genres, rating) and votes in ("1000", " 5000"):
                for genre in genres.split(","):
                    group = expected.setdefault((day, genre, 1999 if year == "1999" else None), [])
                    group.append((float(rating) if rating != "x" else None, int(votes)))
    assert found.keys() == expected.keys()
    for key, group in expected.items():
        row, rated = found[key], [r for r, _ in group if r is not None]
        assert row.numMovies == len(group) and row.avgVotes == pytest.approx(sum(v for _, v in group) / len(group))
        assert row.yearAvgRating == (pytest.approx(sum(rated) / len(rated)) if rated else None)
        assert row.eligible == (sum(len(g) for k, g in expected.items() if k[:2] == key[:2]) >= 20)
