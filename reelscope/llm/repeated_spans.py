"""Removal of long passages that occur more than once in a corpus.

The texts are parsed into phrases at triggers: positions where a rolling hash
is smallest in its surroundings. Equal passages have the same triggers, so any
string of the wanted length can be looked up by its trigger alone, and a corpus
that repeats itself has few distinct phrases.

A *context* is the text around one trigger that holds every string belonging to
it. The dictionary of distinct contexts with their counts settles most of the
corpus: all strings of a context that occurs twice are repeated, and a context
whose first bytes after the trigger occur nowhere else has none. The remaining
contexts are sorted into buckets by those first bytes. A bucket is one stretch
of the corpus in suffix order, and its strings are compared with their
neighbours in that order. Only equality up to the wanted length matters, so
strings are ordered by 64-bit hashes rather than letter by letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import stored, with_row_key
from reelscope.llm.textbytes import Piece, mix, pieces, range_hash, range_sums, whole_groups

LENGTH = 400
TRIGGER_BYTES = 16
# Buckets of more contexts than this are matched by Spark, not within a task.
BUCKET_CONTEXTS = 20_000

_PHRASES = ("doc_id bigint, text_hash bigint, n_bytes bigint, phrases array<struct<"
            "bucket:bigint, context:bigint, begin:int, end:int, trigger:int>>")

def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every stretch of ``width`` values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _reach(length: int) -> int:
    """How far after the start of a window its trigger may lie."""
    return length * 3 // 4


def _phrases(piece: Piece, length: int) -> tuple[np.ndarray, ...]:
    """Triggers of a piece: text, trigger, and first and last window start that they stand for."""
    data, bounds = piece.data, piece.bounds
    reach = _reach(length)
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (range_sums(data),)
    sums = range_sums(data)
    at = np.arange(len(data) - TRIGGER_BYTES + 1)
    rolling = range_hash(sums, at, at + TRIGGER_BYTES)
    keyed = (rolling & ~np.uint64((1 << 30) - 1)) | at.astype(np.uint64)
    trigger = (_sliding_min(keyed, reach)[:n] & np.uint64((1 << 30) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:n]))
    trigger = trigger[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    begin = start[first]
    return np.searchsorted(bounds, begin, side="right") - 1, trigger[first], begin, start[last], sums


def _parse(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                text, trigger, begin, end, sums = _phrases(piece, length)
                rows = batch.slice(piece.first, len(piece.bounds) - 1)
                after = range_hash(sums, trigger, trigger + length - _reach(length) + 1)
                context = mix(range_hash(sums, begin, end + length) + (trigger - begin).astype(np.uint64))
                own = piece.bounds[text]
                found = pa.StructArray.from_arrays(
                    [pa.array(after.view(np.int64)), pa.array(context.view(np.int64)),
                     *(pa.array((x - own).astype(np.int32)) for x in (begin, end, trigger))],
                    ["bucket", "context", "begin", "end", "trigger"])
                at = np.searchsorted(text, np.arange(len(piece.bounds))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "n_bytes": np.diff(piece.bounds),
                    "phrases": pa.ListArray.from_arrays(at, found)})
    return parse


def _cut_contexts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts with lists of open contexts into one row for each context with its bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch["text"][row].as_buffer()
                opened = batch["opened"][row].values.flatten()
                names = [f.name for f in batch["opened"].type.value_type]
                columns = dict(zip(names, opened, strict=True))
                begin, end = columns["begin"].to_numpy(), columns["end"].to_numpy() + length
                yield pa.RecordBatch.from_pydict({
                    "bucket": columns["bucket"], "contexts": columns["contexts"],
                    "text_hash": pa.repeat(batch["text_hash"][row], len(begin)),
                    "begin": columns["begin"], "lead": pa.array(columns["trigger"].to_numpy() - begin),
                    "body": pa.array([text.slice(a, b - a).to_pybytes()
                                      for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())})
    return cut


def _strings(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of some contexts: their hash with bucket and trigger, context and offset."""
    bodies = [b.as_buffer() for b in table["body"]]
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    counts = np.array([len(b) for b in bodies]) - length + 1
    of = np.repeat(np.arange(len(bodies)), counts)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.append(0, np.cumsum(counts + length - 1)[:-1]), counts) + offset
    lead = table["lead"].to_numpy()[of] - offset
    bucket = table["bucket"].to_numpy().view(np.uint64)[of]
    return (mix(range_hash(range_sums(data), start, start + length) + mix(bucket + lead.astype(np.uint64))),
            of, offset)


def _match(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the strings of each bucket with their neighbours in order; give the repeated stretches."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            key, of, offset = _strings(table, length)
            order = np.argsort(key)
            same = key[order][1:] == key[order][:-1]
            repeated = np.zeros(len(key) + 1, dtype=bool)
            repeated[order[1:]] = same
            repeated[order[:-1]] |= same
            at = np.flatnonzero(repeated)
            new = np.append(True, (at[1:] != at[:-1] + 1) | (of[at[1:]] != of[at[:-1]])) if len(at) else at
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at))[:len(first)] - 1
            begin = table["begin"].to_numpy()[of[at[first]]]
            yield pa.RecordBatch.from_pydict({
                "text_hash": table["text_hash"].to_numpy()[of[at[first]]],
                "begin": (begin + offset[at[first]]).astype(np.int32),
                "end": (begin + offset[at[last]] + length).astype(np.int32)})
    return match


def _list_strings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key, of, offset = _strings(batch, length)
                begin = (batch["begin"].to_numpy()[of] + offset).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "begin": begin,
                                                  "text_hash": batch["text_hash"].to_numpy()[of]})
    return strings


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of bytes covered by strings of ``length`` bytes that start at two places or more.

    Returns ``text_hash`` and ``spans``, an array of ``(begin, end)`` in page
    order, merged where they touch, for every distinct text that has any. Texts
    are UTF-8; strings never reach over the end of a text. Copies of a text,
    repeated rows included, are other places. Null texts are empty.
    """
    keyed = with_row_key(docs)
    parsed = stored(keyed.mapInArrow(_parse(length), _PHRASES), "phrases")
    # Copies of a text repeat it from end to end; one of them goes on to the dictionary.
    copies = parsed.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("_id"),
                                             F.max("n_bytes").alias("n_bytes"))
    copied = (copies.filter((F.col("copies") > 1) & (F.col("n_bytes") >= length))
                    .select("text_hash", F.lit(0).alias("begin"), F.col("n_bytes").cast("int").alias("end")))
    phrases = (parsed.select("text_hash", F.explode("phrases").alias("p")).select("text_hash", "p.*"))
    dictionary = (phrases.groupBy("bucket", "context")
                         .agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("sample")))
    shared = stored(dictionary.join(
        dictionary.groupBy("bucket").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("contexts"))
                  .filter("total > 1"), "bucket"), "shared-phrases")
    met = stored(phrases.join(shared, ["bucket", "context"]), "repeated-phrases")
    settled = met.filter("n > 1").select("text_hash", "begin", (F.col("end") + length).alias("end"))

    # Contexts still open, with one sample of each repeated context in their buckets.
    opened = (met.filter((F.col("contexts") > 1) & (F.col("text_hash") == F.col("sample")))
                 .dropDuplicates(["bucket", "context"])
                 .groupBy("text_hash")
                 .agg(F.collect_list(F.struct("bucket", "contexts", "begin", "end", "trigger")).alias("opened"))
                 .join(copies.select("text_hash", "_id"), "text_hash")
                 .withColumnRenamed("text_hash", "_hash"))
    # The join is by text_hash alone, as in without_repeats, so that the texts are shuffled once for both.
    contexts = (keyed.join(opened, F.col("text_hash") == F.col("_hash"))
                     .filter(F.coalesce(F.col("doc_id") <= F.col("_id"), F.lit(True)))
                     .select("text_hash", F.col("text").cast("binary").alias("text"), "opened")
                     .mapInArrow(_cut_contexts(length), "bucket bigint, contexts bigint, text_hash bigint, "
                                                        "begin int, lead int, body binary"))
    large = F.col("contexts") > BUCKET_CONTEXTS
    has_large = not shared.filter(large).isEmpty()
    found = ((contexts.filter(~large) if has_large else contexts)
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_match(length), "text_hash bigint, begin int, end int"))
    spans = copied.unionByName(settled).unionByName(found)
    if has_large:
        strings = stored(contexts.filter(large).mapInArrow(
            _list_strings(length), "key bigint, begin int, text_hash bigint"), "strings")
        twice = strings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        spans = spans.unionByName(strings.join(twice, "key").select(
            "text_hash", "begin", (F.col("begin") + length).alias("end")))
    # All spans of one text are fewer than its bytes; merge them in order.
    return (spans.distinct().groupBy("text_hash")
                 .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("all"))
                 .select("text_hash", _merged(F.col("all")).alias("spans")))


def _merged(spans: Column) -> Column:
    """Join sorted spans that overlap or touch."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(last["end"] >= span["begin"],
                       F.array_append(F.slice(done, 1, F.size(done) - 1), longer))
                 .otherwise(F.array_append(done, span)))
    return F.aggregate(F.slice(spans, 2, F.size(spans)), F.slice(spans, 1, 1), add)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without its repeated spans.

    Returns ``doc_id, text_hash, n_bytes, n_removed, n_spans, kept`` with one
    row for each row of ``docs``; ``kept`` holds the remaining bytes, which
    need not be valid UTF-8 where a span begins inside a character.
    """
    spans = repeated_spans(docs, length).withColumnRenamed("text_hash", "_hash")
    body = F.col("text").cast("binary")
    size = F.length(body).cast("bigint")
    ends = F.concat(F.transform("spans", lambda s: s["begin"]), F.array(size.cast("int")))
    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end"]))
    rest = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")),
                       lambda r: F.substring(body, r["a"] + 1, r["b"] - r["a"]))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return (with_row_key(docs).join(spans, F.col("text_hash") == F.col("_hash"), "left")
            .select("doc_id", "text_hash", size.alias("n_bytes"),
                    F.coalesce(removed, F.lit(0)).alias("n_removed"),
                    F.coalesce(F.size("spans"), F.lit(0)).cast("bigint").alias("n_spans"),
                    F.when(F.col("spans").isNull(), body)
                     .otherwise(F.aggregate(rest, F.lit(b""), lambda x, y: F.concat(x, y))).alias("kept")))
