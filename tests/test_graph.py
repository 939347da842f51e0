"""Graph jobs against brute-force Python on the small catalog."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pandas as pd
import pytest

from reelscope import jobs
from reelscope.operators import graph
from reelscope.operators.communities import communities
from reelscope.operators.graph import bfs_hops, bucketed_table, linked_components, pagerank


def _crew(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "title_crew.parquet"))


def _items(value) -> list[str]:
    return [] if value is None else [x for x in value.split(",") if x != ""]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_director_components_match_union_find(spark, folder):
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ds in _crew(folder)["directors"]:
        people = _items(ds)
        for p in people:
            parent.setdefault(p, p)
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r["director"]: (r["component"], r["componentSize"])
           for r in jobs.director_collaboration_components(spark, folder).collect()}
    assert got == want


def _adjacency(folder):
    adj = defaultdict(set)
    nodes = set()
    for ds, ws in zip(_crew(folder)["directors"], _crew(folder)["writers"]):
        people = set(_items(ds)) | set(_items(ws))
        nodes |= people
        for a in people:
            adj[a] |= people - {a}
    return nodes, adj


def test_degrees_of_separation_match_bfs(spark, folder):
    crew = _crew(folder)
    counts = defaultdict(set)
    for t, ds in zip(crew["tconst"], crew["directors"]):
        for d in _items(ds):
            counts[d].add(t)
    source = min(counts, key=lambda d: (-len(counts[d]), d))
    nodes, adj = _adjacency(folder)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r["nconst"]: r["hops"] for r in jobs.crew_degrees_of_separation(spark, folder).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, folder):
    nodes, adj = _adjacency(folder)
    nodes = sorted(nodes)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if not adj[v])
        new = {v: 0.15 / n + 0.85 * (sum(rank[u] / len(adj[u]) for u in adj[v]) + dangling / n)
               for v in nodes}
        delta = max(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta <= 1e-9:
            break
    got = {r["nconst"]: (r["degree"], r["score"]) for r in jobs.collaboration_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(s for _, s in got.values()) - 1.0) < 1e-6
    for v in nodes:
        assert got[v][0] == len(adj[v])
        assert abs(got[v][1] - rank[v]) < 1e-7


def _modularity(weights, community):
    """Of a graph with ``weights[a][b]``, an own link counting twice its weight."""
    total = sum(sum(near.values()) for near in weights.values())
    inside, size = defaultdict(float), defaultdict(float)
    for a, near in weights.items():
        for b, w in near.items():
            size[community[a]] += w
            inside[community[a]] += w * (community[a] == community[b])
    return sum(inside[c] / total - (size[c] / total) ** 2 for c in size)


def _one_by_one(weights):
    """Communities by moving one node at a time, then whole communities, until nothing changes."""
    home = {v: v for v in weights}
    while True:
        total = sum(sum(near.values()) for near in weights.values())
        strength = {v: sum(near.values()) for v, near in weights.items()}
        community, size, moved, any_move = {v: v for v in weights}, dict(strength), True, False
        while moved:
            moved = False
            for v in sorted(weights):
                near = defaultdict(float)
                for u, w in weights[v].items():
                    if u != v:
                        near[community[u]] += w
                own = community[v]
                size[own] -= strength[v]
                gains = {c: w - strength[v] * size[c] / total for c, w in near.items()}
                gains.setdefault(own, -strength[v] * size[own] / total)
                best = max(sorted(gains), key=gains.get)
                if gains[best] > gains[own] + 1e-9:
                    community[v], moved, any_move = best, True, True
                size[community[v]] += strength[v]
        home = {v: community[c] for v, c in home.items()}
        if not any_move:
            return home
        merged = defaultdict(lambda: defaultdict(float))
        for a, near in weights.items():
            for b, w in near.items():
                merged[community[a]][community[b]] += w
        weights = merged


def test_communities_are_as_good_as_moving_people_one_by_one(spark, folder):
    weights = defaultdict(lambda: defaultdict(float))
    for ds, ws in zip(_crew(folder)["directors"], _crew(folder)["writers"]):
        people = set(_items(ds)) | set(_items(ws))
        for a in people:
            for b in people - {a}:
                weights[a][b] += 1
    rows = jobs.crew_communities(spark, folder).collect()
    found = {r["nconst"]: r["community"] for r in rows}
    assert len(rows) == len(found) and set(found) == set(weights)
    assert _modularity(weights, found) >= 0.97 * _modularity(weights, _one_by_one(weights))
    groups = defaultdict(set)
    for person, community in found.items():
        groups[community].add(person)
    assert all(r["members"] == len(groups[r["community"]]) for r in rows)
    for community, people in groups.items():
        assert community == min(people)
        reached, todo = {community}, [community]
        while todo:
            new = (set(weights[todo.pop()]) & people) - reached
            reached |= new
            todo += new
        assert reached == people


def test_no_links_make_no_communities(spark):
    assert communities(spark.createDataFrame([], "src string, dst string, weight bigint")).count() == 0


def test_joins_leave_bucketed_links_in_place(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a")], "node string, dst string")
    ranks = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "node string, score double")
    table = bucketed_table(links, "node", 8)
    joined = spark.table(table).join(ranks.hint("merge"), "node")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert joined.count() == 2
    spark.sql(f"DROP TABLE {table}")


@pytest.fixture
def saved_by(monkeypatch):
    """The keys by which tables were saved so that joins leave them in place."""
    keys, save = [], graph.bucketed_table
    monkeypatch.setattr(graph, "bucketed_table", lambda df, key, buckets: keys.append(key) or save(df, key, buckets))
    return keys


def test_hops_leave_memberships_in_place(spark, saved_by):
    members = spark.createDataFrame([("ab", "a"), ("ab", "b"), ("bc", "b"), ("bc", "c"), ("abc", "c"), ("d", "d")], "group string, node string")
    found = bfs_hops(members, spark.createDataFrame([("a",)], "node string"))
    assert {tuple(r) for r in found.collect()} == {("a", 0), ("b", 1), ("c", 2)}
    assert saved_by == ["n", "g"]


def test_pagerank_needs_few_rounds(spark, saved_by):
    ends = [("hub", str(i)) for i in range(5)] + [("0", "1")]
    nodes = spark.createDataFrame([("hub",), ("alone",), *[(str(i),) for i in range(5)]], "node string")
    found = {r["node"]: r["score"] for r in pagerank(nodes, spark.createDataFrame(ends + [(b, a) for a, b in ends], "src string, dst string")).collect()}
    near = defaultdict(list)
    for a, b in ends:
        near[a].append(b)
        near[b].append(a)
    for v, score in found.items():
        plain = 0.15 / 7 + 0.85 * (sum(found[u] / len(near[u]) for u in near[v]) + found["alone"] / 7)
        assert abs(score - plain) <= 1e-9
    assert abs(sum(found.values()) - 1) < 1e-9
    # Plain steps need over 100 rounds here: the errors of a star shrink by 15% a round.
    assert 2 < len(saved_by) < 50


def test_linked_components_find_the_lowest_node(spark):
    ends = [(f"{i:02d}", f"{i + 1:02d}") for i in range(20) if i != 9]
    links = spark.createDataFrame(ends + [(b, a) for a, b in ends], "src string, dst string")
    found = {r["node"]: r["component"] for r in linked_components(links, 4).collect()}
    assert found == {f"{i:02d}": "00" if i < 10 else "10" for i in range(21)}
