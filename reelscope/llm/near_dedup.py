"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Each tree of the join starts with
all documents in one node. A node picks one or two coordinates of the MinHash
signature and sends every document to the child that its minwise values there
name, so similar documents keep meeting while others part. With 1 / threshold
children on average, a pair at the threshold is expected to stay together in
one child of every node, and independent trees raise the recall.

A node with few documents is compared exhaustively. A node that no longer
shrinks because its documents are all alike is dealt into blocks, and a few of
its documents, the hubs, join every block: they connect near copies of all blocks
without comparing each with each. Only documents that are still apart from the
largest group of their node are then compared with all of it. Signatures find
candidates; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import keep_rows, stored, with_row_key
from reelscope.llm.textbytes import mix, pieces, range_hash, range_sums, whole_groups
from reelscope.operators.graph import connected_components

SIGNATURE = 64
TREES = 10
NODE_DOCUMENTS = 256
# Documents of a large node that take part in each of its blocks.
HUBS = 8
# Documents of which this share stays together for so many levels in a row are alike. One level tells
# little: documents that only share a passage may all have their minwise value from it.
ALIKE_SHARE = 0.8
ALIKE_LEVELS = 3
# Signatures estimate similarity with a standard error under 0.05 near the threshold.
ESTIMATE_SLACK = 0.18

_SEEDS = np.random.default_rng(7).integers(1, 2**64, SIGNATURE, dtype=np.uint64) | np.uint64(1)


def _shingle_sets(column: pa.Array, words_each: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per piece: its first row, sorted distinct shingle hashes text by text, and their bounds."""
    for piece in pieces(column):
        starts, ends, first = piece.words()
        words = range_hash(range_sums(piece.data, lower=True), starts, ends)
        texts = len(piece.bounds) - 1
        of_text = np.repeat(np.arange(texts), np.diff(first))
        shingle = np.zeros(len(words), dtype=np.uint64)
        for i in range(words_each):
            # Past the end of a text nothing is added: that leaves short texts one whole sequence.
            at = np.minimum(np.arange(len(words)) + i, max(len(words) - 1, 0))
            inside = (np.arange(len(words)) + i < len(words)) & (of_text[at] == of_text)
            shingle = np.where(inside, mix(shingle + words[at]), shingle)
        last = np.maximum(first[1:] - words_each + 1, first[:-1] + 1)
        whole = np.arange(len(words)) < last[of_text]
        of_text, shingle = of_text[whole], shingle[whole]
        order = np.lexsort((shingle, of_text))
        of_text, shingle = of_text[order], shingle[order]
        new = np.ones(len(shingle), dtype=bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (of_text[1:] != of_text[:-1])
        of_text, shingle = of_text[new], shingle[new]
        yield piece.first, shingle, np.searchsorted(of_text, np.arange(texts + 1))


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """32-bit minwise values, one row for each set; empty sets have zeros."""
    out = np.zeros((len(bounds) - 1, SIGNATURE), dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for i, seed in enumerate(_SEEDS):
            values = ((shingles * seed) >> np.uint64(32)).astype(np.uint32)
            out[full, i] = np.minimum.reduceat(values, bounds[full])
    return out


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as one binary value."""
    data = np.ascontiguousarray(rows)
    width = data.shape[1] * data.itemsize
    offsets = (np.arange(len(data) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _describe(words_each: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, bounds in _shingle_sets(batch["text"], words_each):
                rows = batch.slice(row, len(bounds) - 1)
                sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "text_hash": rows["text_hash"],
                    "n_shingles": np.diff(bounds),
                    "set_id": mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64),
                    "signature": _fixed_binary(_signatures(shingles, bounds))})
    return describe


def _sets(words_each: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, bounds in _shingle_sets(batch["text"], words_each):
                yield pa.RecordBatch.from_pydict({
                    "set_id": batch["set_id"].slice(row, len(bounds) - 1),
                    "shingles": pa.Array.from_buffers(
                        pa.binary(), len(bounds) - 1,
                        [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(shingles)])})
    return sets


def _leaves(sets: DataFrame, threshold: float, trees: int, node_documents: int) -> DataFrame:
    """Nodes to compare: ``node, size, set_id``, from all trees."""
    more = 1 / threshold - 1  # chance of a second child
    members = sets.select("set_id", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"))
    members = members.select("set_id", F.xxhash64("tree").alias("node"), F.lit(2**62).alias("size"),
                             F.lit(0).alias("alike"))
    leaves, level = None, 0
    while True:
        # The node alone decides on its children, so all of its documents agree.
        children = F.when(F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(1_000_003)) < more * 1_000_003, 2).otherwise(1)
        at = F.pmod(F.xxhash64("node", "child"), F.lit(SIGNATURE)) * 4 + 1
        parts = (members.join(sets.select("set_id", "signature"), "set_id")
                        .withColumn("child", F.explode(F.sequence(F.lit(1), children)))
                        .select("set_id", F.col("size").alias("parent"), "alike",
                                F.xxhash64("node", at, F.substring("signature", at.cast("int"), F.lit(4)))
                                .alias("node")))
        parts = stored(parts, f"paths-{level}")
        sizes = parts.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        alike = F.when(F.col("size") >= F.col("parent") * ALIKE_SHARE, F.col("alike") + 1).otherwise(0)
        nodes = stored(parts.join(sizes, "node").withColumn("alike", alike), f"nodes-{level}")
        done = (F.col("size") <= node_documents) | (F.col("alike") >= ALIKE_LEVELS)
        found = nodes.filter(done).select("node", "size", "set_id")
        leaves = found if leaves is None else leaves.unionByName(found)
        members, level = nodes.filter(~done).select("set_id", "node", "size", "alike"), level + 1
        if members.isEmpty():
            return leaves


def _components(linked: np.ndarray) -> np.ndarray:
    """Smallest member linked to each member, directly or not, in a stack of link matrices."""
    count, size, _ = linked.shape
    labels = np.broadcast_to(np.arange(size), (count, size))
    while True:
        new = np.where(linked, labels[:, None, :], size).min(axis=2)
        new = np.take_along_axis(new, new, axis=1)
        if (new == labels).all():
            return labels
        labels = new


def _candidates(least_equal: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Split tasks into clusters of documents of different parts whose signatures are alike enough."""
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            table = table.combine_chunks()
            tasks, ids, parts = (table[c].to_numpy() for c in ("task", "set_id", "part"))
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
            begin = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1]))
            sizes = np.diff(np.append(begin, len(tasks)))
            for size in np.unique(sizes[sizes > 1]):
                groups = begin[sizes == size]
                for some in np.array_split(groups, -(-len(groups) * int(size)**2 // 1_000_000)):
                    rows = some[:, None] + np.arange(size)
                    equal = np.zeros((len(some), size, size), dtype=np.uint8)
                    for i in range(SIGNATURE):
                        values = signatures[rows, i]
                        equal += values[:, :, None] == values[:, None, :]
                    part = parts[rows]
                    apart = (part[:, :, None] != part[:, None, :]) | np.eye(size, dtype=bool)
                    labels = _components((equal >= least_equal) & apart)
                    cluster = (np.arange(len(some))[:, None] * size + labels).ravel()
                    member = ids[rows.ravel()]
                    shared = np.bincount(cluster, minlength=len(cluster))[cluster] > 1
                    # The same cluster found in several trees gets the same id.
                    name = np.zeros(len(cluster), dtype=np.uint64)
                    np.add.at(name, cluster, mix(member.view(np.uint64)))
                    yield pa.RecordBatch.from_pydict({"cluster": name[cluster][shared].view(np.int64),
                                                      "set_id": member[shared]})
    return candidates


def _links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the documents of each cluster on their full sets: ``link, set_id``."""
    def joined(sets: list[np.ndarray]) -> np.ndarray:
        """The smallest member that each member is linked with, directly or not."""
        sizes = np.array([len(s) for s in sets])
        starts = np.append(0, np.cumsum(sizes)[:-1])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        label, inside = np.arange(len(sets)), np.zeros(codes.max() + 1, dtype=np.int64)
        for i, own in enumerate(sets[:-1]):
            mine = codes[starts[i]:starts[i] + len(own)]
            inside[mine] = 1
            common = np.add.reduceat(inside[codes[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
            inside[mine] = 0
            near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:] - common)) + i + 1
            merged = np.unique(label[np.append(near, i)])
            if len(merged) > 1:
                label[np.isin(label, merged)] = merged[0]
        return label

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cluster"):
            clusters, ids = table["cluster"].to_numpy(), table["set_id"].to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for chunk in table["shingles"].chunks for s in chunk]
            begin = np.append(np.flatnonzero(np.append(True, clusters[1:] != clusters[:-1])), len(clusters))
            for a, b in zip(begin[:-1], begin[1:], strict=True):
                label = joined(sets[a:b])
                linked = np.bincount(label, minlength=b - a)[label] > 1
                if linked.any():
                    # Named by a member, so that clusters which overlap repeat few links.
                    yield pa.RecordBatch.from_pydict({"link": ids[a:b][label][linked],
                                                      "set_id": ids[a:b][linked]})
    return links


def _blocks(leaves: DataFrame, node_documents: int) -> DataFrame:
    """The tasks that each node is compared in: ``set_id, task``; their rows grow in proportion to the node."""
    blocks = F.ceil(F.col("size") / node_documents).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit(3)), blocks).cast("int")
    dealt = leaves.select("set_id", F.xxhash64("node", own).alias("task"))
    lowest = [F.min_by("set_id", F.xxhash64("set_id", F.lit(10 + i))) for i in range(HUBS)]
    hubs = (leaves.filter(F.col("size") > node_documents).groupBy("node", "size")
                  .agg(F.array_distinct(F.array(*lowest)).alias("hubs"))
                  .select("node", "size", F.explode("hubs").alias("set_id"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).filter(F.col("block") != own))
    return dealt.unionByName(hubs.select("set_id", F.xxhash64("node", "block").alias("task")))


def _remaining(leaves: DataFrame, groups: DataFrame, node_documents: int) -> DataFrame:
    """Tasks for the documents of large nodes that are not in the largest group there: ``set_id, part, task``.

    Each of them meets every document of its node; ``part`` is the group that a
    document is in already.
    """
    members = (leaves.filter(F.col("size") > node_documents).join(groups, "set_id", "left")
                     .select("node", "size", "set_id", F.coalesce("component", "set_id").alias("part")))
    counts = members.groupBy("node", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("node").agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("all"))
    split = largest.select("node", F.col("most.part").alias("main"), (F.col("all") - F.col("most.n")).alias("others"))
    members = members.join(split.filter("others > 0"), "node")

    def dealt(count: str, salt: int) -> tuple[Column, Column]:
        blocks = F.ceil(F.col(count) / node_documents).cast("int")
        return F.pmod(F.xxhash64("set_id", F.lit(salt)), blocks).cast("int"), F.sequence(F.lit(0), blocks - 1)

    (row, rows), (column, columns) = dealt("others", 4), dealt("size", 5)
    other = members.filter(F.col("part") != F.col("main")).withColumn("row", row).withColumn("column", F.explode(columns))
    every = members.withColumn("column", column).withColumn("row", F.explode(rows))
    return other.unionByName(every).select("set_id", "part", F.xxhash64("node", "row", "column").alias("task")).distinct()


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, trees: int = TREES,
                    node_documents: int = NODE_DOCUMENTS) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Words are split at ASCII white space with A-Z in lower case; shingles are
    ``words_each`` words, and a shorter text is one shingle. Returns ``doc_id,
    text_hash, n_shingles, component_id, kept``: ``component_id`` is the
    smallest ``doc_id`` reachable over links, and that document is kept. Null
    and empty texts have no shingles, link with nothing and are kept. Rows with
    a null ``doc_id`` take part but are kept only if nothing they link with has
    an id. Equal sets form one node from the start, so copies cost nothing.
    Sets and shingles are told apart by 64-bit hashes.
    """
    described = stored(with_row_key(docs).mapInArrow(
        _describe(words_each), "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, signature binary"),
        "shingled")
    sets = stored(described.filter("n_shingles > 0").select("set_id", "signature").distinct(), "shingle-sets")
    leaves = _leaves(sets, percent / 100, trees, node_documents)

    least = int(np.floor(SIGNATURE * (percent / 100 - ESTIMATE_SLACK)))

    def confirmed(tasks: DataFrame) -> DataFrame:
        """Links between documents of different parts that meet in one of the ``tasks``."""
        compared = tasks.join(sets, "set_id").repartition("task").sortWithinPartitions("task", "set_id")
        clusters = stored(compared.select("task", "set_id", "part", "signature")
                                  .mapInArrow(_candidates(least), "cluster bigint, set_id bigint").distinct(), "clusters")
        # One text stands for each set that has candidates.
        texts = (described.join(clusters.select("set_id").distinct(), "set_id", "left_semi")
                          .groupBy("set_id").agg(F.min(F.struct("text_hash", "doc_id")).alias("row"))
                          .select("set_id", F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")))
        keyed = with_row_key(docs)
        wanted = (keyed.join(texts, keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed["text_hash"] == F.col("_hash")))
                       .select("set_id", "text").mapInArrow(_sets(words_each), "set_id bigint, shingles binary"))
        return stored(clusters.join(wanted, "set_id").repartition("cluster").sortWithinPartitions("cluster", "set_id")
                              .select("cluster", "set_id", "shingles")
                              .mapInArrow(_links(percent), "link bigint, set_id bigint").distinct(), "links")

    links = confirmed(_blocks(leaves, node_documents).withColumn("part", F.col("set_id")))
    groups = connected_components(links, "link", "set_id")
    remaining = stored(_remaining(leaves, groups, node_documents), "remaining")
    if not remaining.isEmpty():
        more = confirmed(remaining)
        if not more.isEmpty():
            groups = connected_components(links.unionByName(more), "link", "set_id")

    labelled = (described.drop("signature").join(groups, "set_id", "left")
                         .withColumn("component", F.coalesce("component", "set_id")))
    smallest = (labelled.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (labelled.join(smallest, "component", "left")
                    .select("doc_id", "text_hash", "n_shingles", own.alias("component_id"))
                    .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    return keep_rows(docs, near_duplicates(docs, words_each, percent).filter("kept").select("doc_id", "text_hash"))
