"""How far the sources of each language differ in their words.

Words that only one or two documents use say nothing about a source, yet they
are most of a vocabulary. They are discarded by their beginnings: a word cannot
be in three documents if its first four letters are not. Each pass over the texts
counts the documents that hold a longer prefix, and only for words whose shorter
prefix was frequent, until the last pass counts the complete words that are left.
Frequent prefixes are remembered as marks in a bit table of fixed size. Two
prefixes may share a mark, which lets some rare words through to the last pass;
there they are counted exactly and dropped.

All scores are whole numbers: a word's share of a source is scaled to a billion
and rounded down, and so is every divergence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.storage import stored
from reelscope.llm.textbytes import Piece, lower_case, mix, pieces, range_hash, range_sums

PREFIX_BYTES = (4, 8)
MARKS = 1 << 26
PIECE_BYTES = 4 << 20
MATRIX_CELLS = 1 << 20

# Words are runs of A-Z, a-z and all characters beyond ASCII.
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _groups(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """A 64-bit number for the values of ``columns`` in each row, the same in every batch."""
    code = np.zeros(batch.num_rows, dtype=np.uint64)
    for name in columns:
        values = batch[name].dictionary_encode()
        hashes = [np.uint64(0)] * len(values.dictionary)
        for i, piece in enumerate(pieces(values.dictionary, piece_bytes=0)):
            sums = range_sums(piece.data)
            hashes[i] = range_hash(sums, np.array([0]), np.array([len(piece.data)]))[0]
        code = mix(code + np.array(hashes, dtype=np.uint64)[values.indices.to_numpy()])
    return code


def _terms(piece: Piece, lang: np.ndarray, known: np.ndarray | None,
           length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words whose first ``length`` bytes are marked in ``known``: text, start, end and running sums.

    ``lang`` holds a number for the language of each text of the piece.
    """
    starts, ends, first = piece.words(_LETTERS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sums = range_sums(piece.data, lower=True)
    if known is not None:
        slot = mix(range_hash(sums, starts, np.minimum(ends, starts + length)) + lang[text]) % np.uint64(MARKS)
        alive = (known[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
        text, starts, ends = text[alive], starts[alive], ends[alive]
    return text, starts, ends, sums


def _prefix_documents(batches: Iterator[pa.RecordBatch], length: int, known: Broadcast | None,
                      known_length: int) -> Iterator[pa.RecordBatch]:
    """How many texts of a language hold each prefix of ``length`` bytes: ``slot, docs``."""
    for batch in batches:
        langs = _groups(batch, "lang")
        for piece in pieces(batch["text"], PIECE_BYTES):
            lang = langs[piece.first:piece.first + len(piece.bounds) - 1]
            text, starts, ends, sums = _terms(piece, lang, known and known.value, known_length)
            prefix = mix(range_hash(sums, starts, np.minimum(ends, starts + length)) + lang[text])
            _, once = np.unique(mix(prefix + text.astype(np.uint64)), return_index=True)
            slots, docs = np.unique(prefix[once] % np.uint64(MARKS), return_counts=True)
            yield pa.RecordBatch.from_pydict({"slot": slots.astype(np.int64), "docs": docs.astype(np.int64)})


def _marks(counts: DataFrame, min_docs: int) -> Broadcast:
    """The bit table of all slots that ``min_docs`` documents share; 8 MiB whatever the input."""
    frequent = counts.groupBy("slot").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    rows = (frequent.groupBy(F.shiftright("slot", 6).alias("word"))
                    .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(MARKS >> 6, dtype=np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return counts.sparkSession.sparkContext.broadcast(table)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as a column of strings."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _term_counts(batches: Iterator[pa.RecordBatch], known: Broadcast, known_length: int) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of complete words: ``lang, source, term, n, docs``."""
    for batch in batches:
        langs, groups = _groups(batch, "lang"), _groups(batch, "lang", "source")
        for piece in pieces(batch["text"], PIECE_BYTES):
            rows = slice(piece.first, piece.first + len(piece.bounds) - 1)
            text, starts, ends, sums = _terms(piece, langs[rows], known.value, known_length)
            term = mix(range_hash(sums, starts, ends) + groups[rows][text])
            _, shown, n = np.unique(term, return_index=True, return_counts=True)
            _, once = np.unique(mix(term + text.astype(np.uint64)), return_index=True)
            _, docs = np.unique(term[once], return_counts=True)
            row = pa.array(text[shown] + piece.first)
            yield pa.RecordBatch.from_pydict({
                "lang": batch["lang"].take(row), "source": batch["source"].take(row),
                "term": _slices(lower_case(piece.data), starts[shown], ends[shown]),
                "n": n.astype(np.int64), "docs": docs.astype(np.int64)})


def frequent_terms(docs: DataFrame, min_docs: int = 3, prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """Words that at least ``min_docs`` documents of a language hold, with their counts.

    Returns ``lang, term, n, sources``: occurrences in the language and, as an
    array of ``source, n``, in each source that has the word. A null language,
    source or text counts as empty. Texts are read once for each prefix length
    and once for the complete words.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    known, known_length = None, 0
    for length in prefix_bytes:
        count = partial(_prefix_documents, length=length, known=known, known_length=known_length)
        known = _marks(texts.select("lang", "text").mapInArrow(count, "slot bigint, docs bigint"), min_docs)
        known_length = length
    counted = texts.mapInArrow(partial(_term_counts, known=known, known_length=known_length),
                               "lang string, source string, term string, n bigint, docs bigint")
    by_source = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "term")
                     .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                          F.collect_list(F.struct("source", "n")).alias("sources"))
                     .filter(F.col("docs") >= min_docs).drop("docs"))


def _share(n: Column, total: Column) -> Column:
    """``1 + floor(10^9 * (n + 1) / total)`` by long division, three digits at a time."""
    share, rest = F.lit(0).cast("bigint"), n + 1
    for _ in range(3):
        share, rest = share * 1000 + F.call_function("div", rest * 1000, total), (rest * 1000) % total
    return share + 1


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays."""
    share, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        part, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + part
    return share + 1


def _pair_sums(batches: Iterator[pa.RecordBatch],
               totals: dict[str, tuple[list[str], list[int]]]) -> Iterator[pa.RecordBatch]:
    """Divergence of every source from every other one, summed over the words of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            names, total = totals[lang][0], np.array(totals[lang][1])
            held = batch["sources"].filter(pc.equal(batch["lang"], lang))
            step = max(1, MATRIX_CELLS // len(names))
            for begin in range(0, len(held), step):
                part = held.slice(begin, step)
                flat = part.flatten()
                counts = np.zeros((len(part), len(names)), dtype=np.int64)
                counts[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()),
                       pc.index_in(flat.field("source"), pa.array(names)).to_numpy()] = flat.field("n").to_numpy()
                share = _shares(counts, total)
                found = sums.setdefault(lang, np.zeros((len(names), len(names)), dtype=np.int64))
                for i in range(len(names)):
                    apart = share[:, i:i + 1] - share
                    found[i] += (apart * apart // share).sum(axis=0)
    for lang, found in sums.items():
        names = totals[lang][0]
        for name, values in zip(names, found, strict=True):
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [name] * len(names),
                                              "item": names, "value": values})


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Which sources of a language use other words than the rest, and which words these are.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item
    is another source of the language and the value their divergence over all
    frequent words. In part ``term`` it is a word that the source uses more than
    its language does, the ``top_terms`` most telling ones. Ranks begin at 1 for
    each source and part; ties go by the item's bytes.

    Every source that occurs with a language is compared with every other one,
    even one without words; a language without frequent words gives zeros. A null
    language, source or text counts as empty, repeated rows count each, and an
    empty table gives no rows. The totals of all sources are held by each task,
    since the result itself has a row for every two of them.
    """
    terms = stored(frequent_terms(docs, min_docs), "frequent-terms")
    occurring = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    used = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_n"))
    groups = stored(occurring.join(used, ["lang", "source"], "left").join(kept, "lang", "left")
                             .select("lang", "source", (F.coalesce("n", F.lit(0)) + F.col("kept")).alias("total"),
                                     (F.col("lang_n") + F.col("kept")).alias("lang_total")), "source-totals")

    totals: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.filter("total IS NOT NULL").orderBy("lang", "source").toLocalIterator():
        names, sizes = totals.setdefault(row.lang, ([], []))
        names.append(row.source)
        sizes.append(row.total)
    sums = (terms.select("lang", "sources")
                 .mapInArrow(partial(_pair_sums, totals=totals), "lang string, source string, item string, value bigint")
                 .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source != item")
                   .join(sums, ["lang", "source", "item"], "left")
                   .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    share, usual = _share(F.col("s.n"), F.col("total")), _share(F.col("n"), F.col("lang_total"))
    told = (terms.select("lang", "term", "n", F.explode("sources").alias("s")).withColumn("source", F.col("s.source"))
                 .join(groups, ["lang", "source"])
                 .select("lang", "source", "term", share.alias("p"), usual.alias("q")).filter("p > q")
                 .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                         F.expr("(p - q) * (p - q) div q").alias("value")))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked_terms = told.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked_terms)
