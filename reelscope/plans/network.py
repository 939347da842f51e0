"""Collaboration-graph analyses over the crew lists.

People are linked when credited on the same title. The graph is kept as
(title, person) memberships, which is how the crew table stores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import list_items
from reelscope.operators.communities import communities
from reelscope.operators.graph import bfs_hops, connected_components, pagerank
from reelscope.sources.catalog import Catalog


def _members(crew: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    parts = [crew.filter(F.col(r).isNotNull())
                 .select("tconst", F.explode(list_items(r)).alias("person"))
             for r in roles]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("person") != "").distinct()


def director_collaboration_components(cat: Catalog) -> DataFrame:
    """Each director with the smallest director key of its co-direction component and its size."""
    members = _members(cat.title_crew, ("directors",))
    comp = connected_components(members, "tconst", "person")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("componentSize"))
    return (comp.join(sizes, "component")
                .select(F.col("person").alias("director"), "component", "componentSize"))


def most_prolific_director(crew: DataFrame) -> DataFrame:
    """The director key with the most distinct titles as director, ties to the smallest key."""
    credits = _members(crew, ("directors",))
    counts = credits.groupBy("person").agg(F.count(F.lit(1)).alias("titles"))
    return counts.orderBy(F.desc("titles"), F.asc("person")).limit(1).select("person")


def crew_degrees_of_separation(cat: Catalog) -> DataFrame:
    """Shortest collaboration distance of every reachable crew member from the top director."""
    members = _members(cat.title_crew, ("directors", "writers"))
    hops = bfs_hops(members, most_prolific_director(cat.title_crew), "tconst", "person")
    return hops.select(F.col("person").alias("nconst"), F.col("hops").cast("int").alias("hops"))


def collaboration_links(members: DataFrame) -> DataFrame:
    """Undirected links, one row per direction, between people sharing a title: ``src, dst, weight``.

    ``weight`` is the number of titles that they share. Pairs are formed inside one title's credit list, whose length is bounded
    by the crew lists of a single row.
    """
    crews = members.groupBy("tconst").agg(F.collect_set("person").alias("crew"))
    return (crews.select(F.explode("crew").alias("src"), "crew")
                 .select("src", F.explode("crew").alias("dst"))
                 .filter(F.col("src") != F.col("dst"))
                 .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def crew_communities(cat: Catalog) -> DataFrame:
    """Groups of people who mostly work with each other: ``nconst, community, members``.

    ``community`` is the lowest person key of the group. People who share no
    title with anyone are left out.
    """
    found = communities(collaboration_links(_members(cat.title_crew, ("directors", "writers"))))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return found.join(sizes, "community").select(F.col("node").alias("nconst"), "community", "members")


def collaboration_pagerank(cat: Catalog, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank score of every crew member in the collaboration graph."""
    members = _members(cat.title_crew, ("directors", "writers"))
    nodes = members.select(F.col("person").alias("node")).distinct()
    ranks = pagerank(nodes, collaboration_links(members).select("src", "dst"), damping, tol)
    return ranks.select(F.col("node").alias("nconst"), "degree", "score")
