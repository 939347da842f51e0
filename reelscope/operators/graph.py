"""Iterative graph operators expressed as DataFrame joins and aggregates.

Graphs here are stored as *membership* edges ``(group, node)`` - a title and
a person credited on it - rather than as node pairs. Two nodes are linked when
they share a group. Connected components and breadth-first search work on the
membership edges directly, so a title with many credits never expands into
all of its pairs.

Every iteration ends in a reliable ``checkpoint()`` or a table in the session's
shared checkpoint folder, which cuts the plan lineage (plans would otherwise grow
with each iteration) and lets a job resume from the last state when
executors are lost. The driver only runs the loop and reads one number per
iteration (how many labels changed, or whether the frontier is empty).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.session import reliable_checkpoint as _save
from reelscope.session import scratch_path


def _lowest_labels(nodes: DataFrame, around: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``n, label`` for the ``nodes`` (``n``): the smallest key that each can reach.

    ``around`` gets ``n, label`` and returns ``n, near``, the smallest label next to
    each node. Each round every node takes that, also hands it to the node that
    its old label names, and then takes the label of its new label. Handing
    labels on merges whole chains at once, so the rounds grow with the
    logarithm of the component size, and the loop runs until no label changes.
    """
    labels = _save(nodes.select("n", F.col("n").alias("label")))
    while True:
        step = _save(labels.join(around(labels), "n").select("n", "label", F.least("label", "near").alias("new")))
        handed = (step.filter(F.col("new") < F.col("label"))
                      .groupBy(F.col("label").alias("n")).agg(F.min("new").alias("handed")))
        lower = _save(step.join(handed, "n", "left")
                          .select("n", "label", F.least("new", "handed").alias("new")))
        # A label is itself a node: take over the label that it has by now.
        ahead = lower.filter(F.col("new") < F.col("n")).select(F.col("n").alias("new"), F.col("new").alias("ahead"))
        after = _save(lower.join(ahead, "new", "left")
                           .select("n", "label", F.least("new", "ahead").alias("new")))
        labels = after.select("n", F.col("new").alias("label"))
        if after.filter(F.col("new") != F.col("label")).isEmpty():
            return labels


def connected_components(members: DataFrame, group: str = "group", node: str = "node") -> DataFrame:
    """Label every node with the smallest node key of its connected component.

    ``members`` holds ``(group, node)`` rows; nodes sharing a group are linked.
    Returns ``node, component``.
    """
    edges = _save(members.select(F.col(group).alias("g"), F.col(node).alias("n")).distinct())

    def around(labels: DataFrame) -> DataFrame:
        group_min = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("near"))
        return edges.join(group_min, "g").groupBy("n").agg(F.min("near").alias("near"))

    return _lowest_labels(edges.select("n").distinct(), around).select(F.col("n").alias(node), F.col("label").alias("component"))


def linked_components(links: DataFrame, buckets: int) -> DataFrame:
    """``connected_components`` of a graph given by its ``links`` (``src, dst``), each once in each direction."""
    near = bucketed(links.groupBy(F.col("src").alias("n")).agg(F.collect_list("dst").alias("others")), "n", buckets)

    def around(labels: DataFrame) -> DataFrame:
        return (near.join(labels, "n").select(F.explode("others").alias("n"), "label")
                    .groupBy("n").agg(F.min("label").alias("near")))

    return _lowest_labels(near.select("n"), around).select(F.col("n").alias("node"), F.col("label").alias("component"))


def bfs_hops(members: DataFrame, source: DataFrame, group: str = "group", node: str = "node") -> DataFrame:
    """Shortest hop count from ``source`` (one ``node`` row) to every reachable node.

    One hop is a shared group. The frontier walks node -> group -> node; each
    group and node is visited once. Returns ``node, hops``.

    The memberships are kept by node and by group, so a hop moves only its own
    nodes and groups. A group next to the frontier was either just visited or
    is new, and so is a node of a new group: nothing older needs to be looked up.
    """
    spark = members.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_node = bucketed(members.select(F.col(group).alias("g"), F.col(node).alias("n")), "n", parts)
    by_group = bucketed(by_node, "g", parts)
    frontier, hop = source.select(F.col(node).alias("n")), 0
    path, groups = scratch_path(spark, "hops"), scratch_path(spark, "groups")
    seen = None
    while True:
        frontier.write.parquet(f"{path}/hops={hop}")
        frontier = spark.read.schema(frontier.schema).parquet(f"{path}/hops={hop}")
        if frontier.isEmpty():
            return (spark.read.schema(frontier.schema.add("hops", T.IntegerType())).parquet(path)
                         .select(F.col("n").alias(node), "hops"))
        near = frontier.join(by_node, "n").select("g").distinct()
        near = near if seen is None else near.join(seen, "g", "left_anti")
        near.write.parquet(f"{groups}/{hop}")
        seen = spark.read.schema(near.schema).parquet(f"{groups}/{hop}")
        frontier = seen.join(by_group, "g").select("n").distinct().join(frontier, "n", "left_anti")
        hop += 1


def bucketed_table(df: DataFrame, key: str, buckets: int) -> str:
    """Save ``df`` in the shared folder as a table bucketed by ``key`` and return the table's name.

    A checkpoint forgets how its rows were partitioned; a bucketed table does
    not, so joins on ``key`` leave its rows where they are.
    """
    name = f"bucketed_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, key).write.option("path", scratch_path(df.sparkSession, name))
       .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return name


def bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` as saved by ``bucketed_table``. Its files stay in the shared folder, its name does not."""
    table = bucketed_table(df, key, buckets)
    saved = df.sparkSession.table(table)
    df.sparkSession.sql(f"DROP TABLE {table}")
    return saved


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank over an undirected graph, with dangling mass spread evenly.

    ``nodes`` holds ``node``; ``links`` holds each undirected link once in
    each direction as ``src, dst``. Iterates until no score moves by more
    than ``tol``. Returns ``node, degree, score``; scores sum to 1.

    Errors of an undirected graph shrink along real factors between ``-damping``
    and ``damping``, so each round may go further than the plain step, by
    Chebyshev's weights. That takes about a third of the rounds. Nodes without
    links all have one score, which needs no rounds.

    The list of neighbours of each node and the scores are both bucketed by
    node, so a round moves nothing but what nodes hand to their neighbours.
    """
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = bucketed(links.groupBy(F.col("src").alias("node")).agg(F.collect_list("dst").alias("others")), "node", parts)
    base = bucketed(nodes.select("node").distinct().join(near, "node", "left")
                         .select("node", F.coalesce(F.size("others"), F.lit(0)).cast("bigint").alias("degree")), "node", parts)
    n, alone = base.agg(F.count(F.lit(1)), F.count_if(F.col("degree") == 0)).first()
    if n == 0:
        return spark.createDataFrame([], "node string, degree bigint, score double")
    # What every node gets, whatever its neighbours have.
    least = (1.0 - damping) / (n - damping * alone)
    linked = F.col("degree") > 0
    start = F.when(linked, 1.0 / (n - damping * alone)).otherwise(least)
    ranks, weight = base.select("node", "degree", start.alias("before"), start.alias("score")), 1.0
    while True:
        handed = ranks.filter(linked).select("node", (F.col("score") / F.col("degree")).alias("c"))
        contrib = (near.join(handed, "node").select(F.explode("others").alias("node"), "c")
                       .groupBy("node").agg(F.sum("c").alias("c")))
        plain = F.lit(least) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        new = bucketed(ranks.join(contrib, "node", "left").select("node", "degree", "before", "score", plain.alias("plain")), "node", parts)
        if new.agg(F.max(F.abs(F.col("plain") - F.col("score")))).first()[0] <= tol:
            return new.select("node", "degree", F.col("plain").alias("score"))
        further = F.col("before") + F.lit(weight) * (F.col("plain") - F.col("before"))
        ranks = new.select("node", "degree", F.col("score").alias("before"), further.alias("score"))
        weight = 1.0 / (1.0 - damping**2 / (2.0 if weight == 1.0 else 4.0 / weight))
