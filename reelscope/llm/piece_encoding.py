"""SentencePiece encoding and decoding with a relational lattice.

The lattice of a word has an edge for each of its substrings that is a piece.
All distinct words of the corpus are taken at once: their substrings are
exploded, joined to the piece table, and the edges sorted by word. The path with
the highest total score (Viterbi) is then found for many words at a time.
Each distinct word is solved once, however often it occurs.

Words end where a space follows or at a line feed, since no piece goes on
there. Longer runs, as in Chinese or Japanese text, are also cut between any two
characters that no piece holds side by side, so no cut changes the best path.
Runs that stay long are rare, and a plain loop finds their paths. Characters that no piece covers become byte pieces, so decoding gives
back exactly the text that was encoded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import stored, with_row_key
from reelscope.llm.textbytes import Piece, pieces, range_hash, range_sums, whole_groups

# Runs of more bytes without a space are cut wherever no piece can span the cut.
WORD_BYTES = 96
# The encoded words are broadcast up to this size; beyond it, each block of texts of about BLOCK_BYTES gets its own.
BROADCAST_BYTES = 256 << 20
BLOCK_BYTES = 32 << 20
TASK_WORDS = 30_000
# So many batches of edges are solved together.
EDGE_BATCHES = 20
UNKNOWN_PENALTY = 10.0
MERGE_RANK_OFFSET = 500


@dataclass
class PieceModel:
    """Pieces by id with a plain space for the space mark, their scores, and the id of byte 0."""

    pieces: list[str | None]
    scores: list[float]
    byte_zero: int


def load_pieces(model_file: str) -> PieceModel:
    """Read the piece table of a SentencePiece model with byte pieces.

    Unigram models score pieces by log probability. BPE models hold the rank of
    each merge instead; the log probability is then taken to fall with the log
    of the rank, as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
    names = [None if special[i] else model.id_to_piece(i).replace("▁", " ") for i in ids]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s, name in zip(scores, names, strict=True) if name):
        scores = [-math.log(MERGE_RANK_OFFSET - s) for s in scores]
    return PieceModel(names, scores, model.piece_to_id("<0x00>"))


def _pair_keys(text: str) -> np.ndarray:
    """One number for each two neighbouring characters of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    return points[:-1] << 21 | points[1:]


def _joined_pairs(model: PieceModel) -> np.ndarray:
    """Sorted keys of all neighbouring characters within pieces."""
    return np.unique(np.concatenate([np.zeros(0, np.int64), *(_pair_keys(p) for p in model.pieces if p)]))


def _word_borders(piece: Piece, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; together they cover every byte.

    ``joined`` are the pairs of characters between which no long run is cut.
    """
    data = piece.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space, feed = data == 0x20, data == 0x0A
    start = feed.copy()
    start[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
    start[piece.bounds[:-1][np.diff(piece.bounds) > 0]] = True
    start = np.flatnonzero(start)
    size = np.diff(np.append(start, len(data)))
    if (size > WORD_BYTES).any():
        characters = np.flatnonzero((data & 0xC0) != 0x80)[1:]
        free = np.repeat(size > WORD_BYTES, size)[characters]
        free[free] = ~np.isin(_pair_keys(data.tobytes().decode())[free], joined)
        start = np.union1d(start, characters[free])
    return start, np.append(start[1:], len(data))


def _distinct_words(texts: DataFrame, joined: np.ndarray) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                start, end = _word_borders(piece, joined)
                _, at = np.unique(range_hash(range_sums(piece.data), start, end), return_index=True)
                body = piece.data.tobytes()
                words = [body[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string())})

    return texts.select("text").mapInArrow(split, "word string").distinct()


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch["word"]):
            key = range_hash(range_sums(piece.data), piece.bounds[:-1], piece.bounds[1:])
            yield pa.RecordBatch.from_pydict({"word_id": key.view(np.int64),
                                              "word": batch["word"].slice(piece.first, len(key))})


def _best_paths(edges: DataFrame, scores: list[float], lowest: float, byte_zero: int) -> DataFrame:
    """Viterbi for many words at once: ``word_id`` and the ``ids`` on the path with the highest score.

    ``edges`` holds ``word_id, begin, end, id``, all edges of a word in one partition. A character
    that is no piece has the ``id`` -1 less its code point and scores ``lowest``; it keeps its bytes.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.append(scores, lowest)
        for tables in batched(whole_groups(batches, "word_id"), EDGE_BATCHES):
            rows = pa.concat_tables(tables)
            word_id, begin, end, piece = (rows[c].to_numpy() for c in ("word_id", "begin", "end", "id"))
            first = np.append(True, word_id[1:] != word_id[:-1])
            word, words = np.cumsum(first) - 1, int(first.sum())
            order = np.argsort((end.astype(np.int64) * words + word) * WORD_BYTES + begin, kind="stable")
            word, begin, end, piece = word[order], begin[order], end[order], piece[order]
            score = table[np.maximum(piece, -1)]
            best = np.zeros((int(end[-1]) + 1, words))
            chosen = np.zeros(best.shape, np.int64)
            length = np.zeros(words, np.int64)
            stops = np.searchsorted(end, np.arange(1, len(best) + 1))
            for at, (low, high) in enumerate(pairwise(stops.tolist()), start=1):
                here, total = word[low:high], best[begin[low:high], word[low:high]] + score[low:high]
                start = np.flatnonzero(np.append(True, here[1:] != here[:-1]))
                most, ends = np.maximum.reduceat(total, start), here[start]
                top = np.flatnonzero(total == np.repeat(most, np.diff(np.append(start, high - low))))
                best[at, ends], length[ends] = most, at
                chosen[at, ends] = low + top[np.append(True, here[top][1:] != here[top][:-1])]
            path, left = [], np.arange(words)
            while len(left):
                path.append(chosen[length[left], left])
                length[left] = begin[path[-1]]
                left = left[length[left] > 0]
            path = np.concatenate(path)
            path = path[np.lexsort((end[path], word[path]))]
            raw = -1 - piece[path]
            size = np.where(raw < 0, 1, 1 + (raw >= 0x80) + (raw >= 0x800) + (raw >= 0x10000))
            ids, octets = np.repeat(piece[path], size), raw[raw >= 0].astype("<u4").tobytes().decode("utf-32-le").encode()
            ids[ids < 0] = np.frombuffer(octets, np.uint8).astype(np.int32) + byte_zero
            bounds = np.append(0, np.cumsum(size))[np.searchsorted(word[path], np.arange(words + 1))]
            yield pa.RecordBatch.from_pydict({"word_id": word_id[first],
                                              "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))})

    return edges.sortWithinPartitions("word_id").mapInArrow(solve, "word_id bigint, ids array<int>")


def _long_words(words: DataFrame, known: list[tuple[str, int, float]], longest: int, lowest: float,
                byte_zero: int) -> DataFrame:
    """The same best paths by a loop whose time and memory grow only with the length of a word."""
    def best_ids(word: str, table: dict[str, tuple[int, float]]) -> list[int]:
        scores, steps = [0.0], [(0, -1)]
        for end in range(1, len(word) + 1):
            best, step = -math.inf, (end - 1, -1)
            for begin in range(max(0, end - longest), end):
                i, score = table.get(word[begin:end], (-1, lowest if begin == end - 1 else -math.inf))
                if scores[begin] + score > best:
                    best, step = scores[begin] + score, (begin, i)
            scores.append(best)
            steps.append(step)
        parts, end = [], len(word)
        while end:
            begin, i = steps[end]
            parts.append([i] if i >= 0 else [byte_zero + b for b in word[begin:end].encode()])
            end = begin
        return [i for part in reversed(parts) for i in part]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {p: (i, score) for p, i, score in known}
        for batch in batches:
            ids = [best_ids(word.as_py(), table) for word in batch["word"]]
            yield pa.RecordBatch.from_pydict({"word_id": batch["word_id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    return words.select("word_id", "word").mapInArrow(encode, "word_id bigint, ids array<int>")


def encoded_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """``word_id`` and piece ``ids`` of every distinct ``word``."""
    spark = words.sparkSession
    known = [(p, i, float(s)) for i, (p, s) in enumerate(zip(model.pieces, model.scores, strict=True)) if p]
    # Numbers are found faster than texts, which are compared only where the numbers agree.
    table = spark.createDataFrame([(p, i) for p, i, _ in known], "known string, id int").withColumn("key", F.xxhash64("known"))
    longest = max(len(p) for p, _, _ in known)
    lowest = min(s for _, _, s in known) - UNKNOWN_PENALTY
    is_long = F.octet_length("word") > WORD_BYTES
    spots = words.filter(~is_long).select("word_id", "word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("begin"))
    length = F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("begin"))))
    parts = (spots.select("word_id", "word", "begin", length.alias("length"))
                  .select("word_id", "begin", (F.col("begin") + F.col("length")).alias("end"),
                          F.substring("word", F.col("begin") + 1, F.col("length")).alias("piece")))
    # The table is broadcast, so the edges of a word stay in the task that made them.
    found = parts.withColumn("key", F.xxhash64("piece")).join(F.broadcast(table), "key", "left")
    edges = (found.withColumn("id", F.when(F.col("known") == F.col("piece"), F.col("id")))
                  .filter(F.col("id").isNotNull() | (F.col("end") == F.col("begin") + 1))
                  .select("word_id", "begin", "end", F.coalesce("id", -1 - F.ascii("piece")).alias("id")))
    return (_best_paths(edges, model.scores, lowest, model.byte_zero)
            .unionByName(_long_words(words.filter(is_long), known, longest, lowest, model.byte_zero)))


ENCODED = "doc_id bigint, text_hash bigint, ids array<int>"


def _looked_up(batch: pa.RecordBatch, known: np.ndarray, offsets: np.ndarray, ids: np.ndarray,
               joined: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The encoded texts of a batch; word ``known[i]``, in sorted order, has the ids from ``offsets[i]`` on."""
    for piece in pieces(batch["text"]):
        start, end = _word_borders(piece, joined)
        # Looking up each word once and in order saves most of the time, since the table is far larger than the caches.
        found, word = np.unique(range_hash(range_sums(piece.data), start, end).view(np.int64), return_inverse=True)
        word = np.searchsorted(known, found)[word]
        size = offsets[word + 1] - offsets[word]
        total = np.append(0, np.cumsum(size))
        at = np.repeat(offsets[word] - total[:-1], size) + np.arange(total[-1])
        bounds = total[np.searchsorted(start, piece.bounds)].astype(np.int32)
        rows = batch.slice(piece.first, len(piece.bounds) - 1)
        yield pa.RecordBatch.from_pydict({
            "doc_id": rows["doc_id"], "text_hash": rows["text_hash"],
            "ids": pa.ListArray.from_arrays(bounds, pa.array(ids[at].astype(np.int32)))})


def _by_broadcast(texts: DataFrame, words: DataFrame, pieces_known: int, joined: np.ndarray) -> DataFrame:
    """Look every word up in a broadcast table of sorted word ids."""
    # One column at a time, so that the driver never holds the whole table.
    context, rows = texts.sparkSession.sparkContext, words.orderBy("word_id")
    word_ids = context.broadcast(rows.select("word_id").toArrow()["word_id"].to_numpy())
    kind = "smallint" if pieces_known <= 1 << 15 else "int"
    lists = rows.select(F.col("ids").cast(f"array<{kind}>").alias("ids")).toArrow()["ids"].combine_chunks()
    piece_ids = context.broadcast((lists.offsets.to_numpy(), lists.values.to_numpy()))
    del lists
    pa.default_memory_pool().release_unused()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _looked_up(batch, word_ids.value, *piece_ids.value, joined)

    return texts.mapInArrow(encode, ENCODED)


def _by_blocks(texts: DataFrame, words: DataFrame, joined: np.ndarray) -> DataFrame:
    """Deal the texts into blocks and bring each block the ids of just the words in it.

    A word is sent once to each block, however often it occurs there, and a task
    holds one block and its words at a time, however many words there are in all.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks)).cast("int")
    dealt = texts.select("doc_id", "text_hash", "text", block.alias("block")).repartition(blocks, "block")

    def used(rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for batch in rows.to_batches():
            for piece in pieces(batch["text"]):
                found.append(np.unique(range_hash(range_sums(piece.data), *_word_borders(piece, joined))))
        ids = np.unique(np.concatenate(found)).view(np.int64)
        return pa.table({"block": pa.array(np.full(len(ids), rows["block"][0].as_py(), np.int32)), "word_id": ids})

    def encode(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("word_id")
        lists = known["ids"].combine_chunks()
        offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        found = [batch for part in rows.to_batches()
                 for batch in _looked_up(part, known["word_id"].to_numpy(), offsets, lists.flatten().to_numpy(), joined)]
        return pa.Table.from_batches(found, pa.schema({"doc_id": pa.int64(), "text_hash": pa.int64(), "ids": pa.list_(pa.int32())}))

    needed = dealt.groupBy("block").applyInArrow(used, "block int, word_id bigint").join(words, "word_id")
    return dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(encode, ENCODED)


def encoded_texts(docs: DataFrame, model: PieceModel, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``doc_id``, ``text_hash`` and piece ``ids`` of every row's whole text.

    A space is put before the text, as the models expect. Null texts are
    encoded as empty ones. With a unigram model these are the model's own
    encodings; a BPE model merges pieces in a fixed order and splits about one
    word in ten differently, but the ids decode to the same text.
    """
    texts = with_row_key(docs).withColumn("text", F.concat(F.lit(" "), F.col("text")))
    joined = _joined_pairs(model)
    words = stored(_distinct_words(texts, joined).mapInArrow(_with_ids, "word_id bigint, word string"), "words")
    # Few enough words in a task that their edges are sorted in memory.
    tasks = max(1, words.count() // TASK_WORDS)
    encoded = stored(encoded_words(words.repartition(tasks, "word_id"), model), "encoded-words")
    size = encoded.agg(F.sum(F.size("ids") * 4 + 12)).first()[0] or 0
    if size <= broadcast_bytes:
        return _by_broadcast(texts, encoded, len(model.pieces), joined)
    return _by_blocks(texts, encoded, joined)


def decoded_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``text`` that the ``ids`` of every row stand for."""
    octets = [(p or "").encode() for p in model.pieces]
    octets[model.byte_zero:model.byte_zero + 256] = [bytes([b]) for b in range(256)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch["ids"]:
                body = b"".join([octets[i] for i in (ids.values.to_pylist() if ids.is_valid else [])])
                texts.append(body[1:].decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                              "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "text_hash", "ids").mapInArrow(
        decode, "doc_id bigint, text_hash bigint, text string")
