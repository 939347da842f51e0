"""Communities of a weighted graph by modularity, as joins and aggregates.

Nodes start alone and move to the linked community that raises modularity most,
many at once. Two neighbours that swap places would gain nothing, so in every round
a coin decides for each node whether it may move. Once moves hardly pay, each
community becomes one node of a smaller graph and the same starts again there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.graph import bucketed, linked_components
from reelscope.session import scratch_path

# A graph is settled when so many rounds together raise modularity by less than this share of it.
PATIENCE = 2
SETTLED_SHARE = 0.01
# The search ends when a smaller graph raises modularity by less than this share of it.
LEAST_SHARE = 0.001
# A task handles about so many links.
LINKS_PER_TASK = 500_000


def _save(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder.

    Unlike a checkpoint, a table has its true size. Estimates would be
    multiplied by the joins of every round, until planning takes longer than work.
    """
    path = scratch_path(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tasks(links: DataFrame) -> int:
    """So many parts that none gets too many links, and no core is idle."""
    return max(links.count() // LINKS_PER_TASK + 1, links.sparkSession.sparkContext.defaultParallelism)


def _settled(nodes: DataFrame, links: DataFrame, total: float, level: int) -> tuple[DataFrame, float]:
    """Move the ``nodes`` (``node, strength, inner``) until it no longer pays: ``node, community``, modularity.

    ``inner`` is the weight inside a node that stands for a community, and
    ``total`` the strength of all nodes together.
    """
    tasks = _tasks(links)
    # A link of no weight to itself lets every node weigh its own community.
    near = links.unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("weight")))
    # What stays the same is kept by node, so a round moves the links just once: to the nodes that choose.
    near = bucketed(near.repartition(tasks, "dst").groupBy(F.col("dst").alias("node"))
                        .agg(F.collect_list(F.struct(F.col("src").alias("node"), "weight")).alias("near")), "node", tasks)
    state = bucketed(nodes.withColumn("community", F.col("node")), "node", tasks)
    best, history = None, []
    while True:
        coin = F.pmod(F.xxhash64("node", F.lit(level), F.lit(len(history))), F.lit(2)) == 0
        sizes = state.groupBy("community").agg(F.sum("strength").alias("size"))
        target = state.join(sizes, "community").select("node", F.col("community").alias("choice"), "size")
        choices = (near.join(target, "node").select(F.explode("near").alias("near"), "choice", "size")
                       .select("near.*", "choice", "size").repartition(tasks, "node").groupBy("node", "choice")
                       .agg(F.sum("weight").alias("weight"), F.first("size").alias("size")).join(state, "node"))
        own = F.col("choice") == F.col("community")
        others = F.col("size") - F.when(own, F.col("strength")).otherwise(0.0)
        gain = F.col("weight") - F.col("strength") * others / total
        step = bucketed(choices.withColumn("gain", gain).groupBy("node").agg(
            F.first("strength").alias("strength"), F.first("inner").alias("inner"), F.first("community").alias("community"),
            F.max(F.when(own, F.col("gain"))).alias("stay"), F.max(F.when(own, F.col("weight"))).alias("inside"),
            F.max(F.when(own, F.col("size"))).alias("size"),
            F.max(F.when(~own, F.struct("gain", "choice"))).alias("move")), "node", tasks)
        modularity = step.agg(F.sum((F.col("inside") + F.col("inner")) / total
                                    - F.col("strength") * F.col("size") / total**2)).first()[0]
        if not history or modularity > max(history):
            best = step.select("node", "community")
        history.append(modularity)
        if len(history) > PATIENCE and max(history) - max(history[:-PATIENCE]) < SETTLED_SHARE * abs(max(history)):
            return best, max(history)
        moves = coin & (F.col("move.gain") > F.col("stay") + 1e-9)
        state = step.select("node", "strength", "inner",
                            F.when(moves, F.col("move.choice")).otherwise(F.col("community")).alias("community"))


def communities(links: DataFrame) -> DataFrame:
    """Groups of nodes that are linked among themselves more than with others.

    ``links`` holds every undirected link once in each direction as ``src, dst,
    weight``, none from a node to itself. Returns ``node, community``, named by
    its lowest node. Every community is connected by its own links.
    """
    links = _save(links.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    nodes = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength"))
    nodes = _save(nodes.withColumn("inner", F.lit(0.0)))
    total = nodes.agg(F.sum("strength")).first()[0]
    if not total:
        return nodes.select("node", F.col("node").alias("community"))
    home, between, reached, level = nodes.select("node", F.col("node").alias("part")), links, None, 0
    while True:
        found, modularity = _settled(nodes, between, total, level)
        home = _save(home.join(found.withColumnRenamed("node", "part"), "part").select("node", F.col("community").alias("part")))
        if reached is not None and modularity - reached < LEAST_SHARE * abs(modularity):
            break
        reached, level = modularity, level + 1
        ends = (between.join(found.select(F.col("node").alias("src"), F.col("community").alias("a")), "src")
                       .join(found.select(F.col("node").alias("dst"), F.col("community").alias("b")), "dst")
                       .groupBy("a", "b").agg(F.sum("weight").alias("weight")))
        ends = _save(ends)
        inside = ends.filter("a = b").select(F.col("a").alias("community"), "weight")
        nodes = _save(nodes.join(found, "node").groupBy("community")
                           .agg(F.sum("strength").alias("strength"), F.sum("inner").alias("inner"))
                           .join(inside, "community", "left")
                           .select(F.col("community").alias("node"), "strength",
                                   (F.col("inner") + F.coalesce("weight", F.lit(0.0))).alias("inner")))
        between = ends.filter("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
    # A node that moved away may have been the only bridge between two parts of a community.
    kept = (links.join(home.select(F.col("node").alias("src"), F.col("part").alias("a")), "src")
                 .join(home.select(F.col("node").alias("dst"), F.col("part").alias("b")), "dst").filter("a = b"))
    joined = linked_components(kept, _tasks(links))
    return home.join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("community"))
