"""People resolved, rankings resampled, movies compared and catalogs cut, against slower ways to do it."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest

from reelscope.plans import directors, people, subset
from reelscope.sources.catalog import load_catalog, rating_feed
from tests.catalog_builder import MovieFactory, catalog


def test_people_are_told_apart_from_namesakes(spark):
    # People made up for the test: every third has a second entry with a typing error and less known.
    pick = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows, truth = [], {}
    for i in range(400):
        name = " ".join("".join(pick.choice(letters) for _ in range(6)) for _ in range(2)) if i % 20 else "jo smith"
        titles = [f"tt{pick.randrange(150)}" for _ in range(3)]
        person = (name, str(pick.randrange(1900, 2000)), None, pick.choice(["actor", "writer,editor", None]), ",".join(titles))
        rows.append((f"x{pick.random()}", *person))
        truth[rows[-1][0]] = i
        if i % 3 == 0:
            rows.append((f"x{pick.random()}", name[:3] + name[4:], *person[1:4], titles[0]))
            truth[rows[-1][0]] = i
    rows.append(("alone", None, None, None, None, None))
    schema = "entryId string, primaryName string, birthYear string, deathYear string, primaryProfession string, knownForTitles string"
    entries = spark.createDataFrame(rows, schema)
    found = {r.entryId: r.personId for r in people.resolve_people(entries).collect()}
    assert found.keys() == {r[0] for r in rows} and found["alone"] == "alone"
    pairs = [(found[a] == found[b], truth[a] == truth[b]) for a in truth for b in truth if a < b]
    together = [same for grouped, same in pairs if grouped]
    assert np.mean(together) >= 0.9 and sum(together) >= 0.9 * sum(same for _, same in pairs)
    assert people.resolve_people(entries.limit(0)).count() == 0


def test_rank_confidence_agrees_with_plain_resampling(spark):
    pick = random.Random(1)
    m = MovieFactory()
    ratings = {}
    for d in range(9):
        ratings[d] = [round(6 + d / 12 + pick.uniform(-1.5, 1.5), 1) for _ in range(10 + d)]
        for r in ratings[d]:
            m.add(year=1990, genres="Drama", rating=r, directors=f"nm{d}")
    persons = [{"nconst": f"nm{d}", "primaryName": f"D{d}", "birthYear": 1930} for d in range(9)]
    cat = catalog(spark, title_basics=m.basics, title_ratings=m.ratings, title_crew=m.crew, name_basics=persons)
    found = {r.primaryName: r for r in directors.director_rank_confidence(cat).collect()}

    rng = np.random.default_rng(5)
    scores = np.array([np.floor(np.round(rng.choice(r, (20_000, len(r))).mean(axis=1) * 100, 6) + 0.5) for r in ratings.values()])
    fifth = np.array([sorted(set(column))[-5:][0] for column in scores.T])
    for d in range(9):
        row = found[f"D{d}"]
        assert row.filmCount == 10 + d
        assert row.topChance == pytest.approx((scores[d] >= fifth).mean(), abs=0.02)
        assert [row.low, row.high] == pytest.approx(np.quantile(scores[d], [0.025, 0.975]) / 100, abs=0.05)
    again = {r.primaryName: r for r in directors.director_rank_confidence(cat).collect()}
    assert again == found
    assert directors.director_rank_confidence(catalog(spark)).count() == 0


def _similarities(movies):
    """All pairs at once."""
    def shared(lists):
        items = {x: i for i, x in enumerate({x for row in lists for x in row})}
        has = np.zeros((len(lists), len(items) + 1))
        for i, row in enumerate(lists):
            has[i, [items[x] for x in row]] = 1
        both = has @ has.T
        either = has.sum(1)[:, None] + has.sum(1) - both
        return np.divide(both, either, out=np.zeros_like(both), where=either > 0)

    def near(values, most):
        v = np.array([np.nan if x is None else x for x in values])
        return np.nan_to_num(np.maximum(1 - np.abs(v[:, None] - v) / most, 0))
    return (shared([m.genres for m in movies]) + shared([m.crew for m in movies]) + near([m.year for m in movies], 10)
            + near([m.runtime for m in movies], 30)) / 4


def test_subset_keeps_works_whole(spark, data_root):
    cat, feed = (f(spark, os.path.join(data_root, "sf0.01")) for f in (load_catalog, rating_feed))
    root = tempfile.mkdtemp(prefix="subset-")
    listed = subset.write_subset(cat, feed, root, fraction=0.1)
    small = load_catalog(spark, root)
    titles = {r.tconst for r in small.title_basics.collect()}
    episodes = [(r.tconst, r.parentTconst) for r in cat.title_episode.collect()]
    every = {r.tconst for r in cat.title_basics.collect()}
    assert all((e in titles) == (p in titles) for e, p in episodes if e in every and p in every)

    parent = {}
    def work(t):
        while t in parent:
            t = parent[t]
        return t
    for e, p in episodes:
        if work(e) != work(p):
            parent[work(e)] = work(p)
    works, kept = len({work(t) for t in every}), len({work(t) for t in titles})
    assert abs(kept - 0.1 * works) <= 3 * (0.1 * works) ** 0.5 + 1
    for name, key in subset.TITLE_KEYS.items():
        if name != "rating_feed":
            whole, cut = cat.tables()[name], small.tables()[name]
            assert Counter(map(tuple, cut.collect())) == Counter(tuple(r) for r in whole.collect() if r[key] in titles)
    crew = {x for r in small.title_crew.collect() for v in (r.directors, r.writers) if v for x in v.split(",")}
    assert {r.nconst for r in small.name_basics.collect()} == {r.nconst for r in cat.name_basics.collect()} & crew
    assert listed.count() == sum(t.count() for t in small.tables().values()) + rating_feed(spark, root).count()
