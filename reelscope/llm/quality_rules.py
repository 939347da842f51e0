"""Rules that reject poor documents, within a text and across the texts of a host.

Within a text: too few words, or too many words in repeated five-word windows.
Across texts: lines that very many documents of one host share are page
furniture. They are taken out, and a document with too few words left over is
rejected as depleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import keep_rows, row_matches, rows_once, stored, unused_name, with_row_key
from reelscope.llm.textbytes import Piece, mix, pieces, range_hash, range_sums

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# A line is page furniture when more documents of a host hold it than both limits,
# or more than the highest number that the share may ask for on a large host.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.02
LINE_DOCUMENTS_MOST = 1000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_MEASURED = ("doc_id bigint, text_hash bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint, "
             "n_dup_lines bigint, n_repeat_words bigint, lines array<bigint>, line_words array<int>")


def _count_at(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many entries of ``mask`` are set in each stretch between ``bounds``."""
    sums = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=sums[1:])
    return np.diff(sums[bounds])


def _later_copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it has been seen before, and whether it occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, shared = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return again, shared


def _measure(piece: Piece) -> dict[str, np.ndarray | pa.Array]:
    data, bounds = piece.data, piece.bounds
    starts, ends, first = piece.words()
    of_word = np.repeat(np.arange(len(bounds) - 1), np.diff(first)).astype(np.uint64)
    sums = range_sums(data)
    words = range_hash(range_sums(data, lower=True), starts, ends)

    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    # Five-word windows by the exact words, told apart by document.
    exact = range_hash(sums, starts, ends)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= WINDOW:
        n = len(words) - WINDOW + 1
        window = np.zeros(n, dtype=np.uint64)
        for i in range(WINDOW):
            window = mix(window + exact[i:i + n])
        whole = np.flatnonzero(of_word[:n] == of_word[WINDOW - 1:])
        _, shared = _later_copies(mix(window[whole] + mix(of_word[whole] + np.uint64(1))))
        np.add.at(covered, whole[shared], 1)
        np.add.at(covered, whole[shared] + WINDOW, -1)
    repeated = np.cumsum(covered[:-1]) > 0

    # Lines end at line feeds and at the end of a text.
    feeds = np.flatnonzero(data == 0x0A)
    begin = np.union1d(bounds[:-1], feeds + 1)
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - ((end > begin) & (data[end - 1] == 0x0A))
    from_word, to_word = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    full = to_word > from_word
    begin, end, from_word, to_word = begin[full], end[full], from_word[full], to_word[full]
    of_line = np.searchsorted(bounds, begin, side="right") - 1
    again, _ = _later_copies(mix(range_hash(sums, begin, end) + mix(of_line.astype(np.uint64) + np.uint64(1))))
    # A normalised line is its words in lower case, whatever stands between them.
    line = np.add.reduceat(mix(words + np.arange(len(words), dtype=np.uint64)
                               - np.repeat(from_word, to_word - from_word).astype(np.uint64)),
                           from_word) if len(from_word) else np.zeros(0, np.uint64)
    lines_at = np.searchsorted(of_line, np.arange(len(bounds))).astype(np.int32)
    return {
        "n_words": np.diff(first),
        "word_chars": _count_at(in_word & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _count_at(_SYMBOL[data], bounds),
        "n_dup_lines": _count_at(again, lines_at),
        "n_repeat_words": _count_at(repeated, first),
        "lines": pa.ListArray.from_arrays(lines_at, pa.array(line.view(np.int64))),
        "line_words": pa.ListArray.from_arrays(lines_at, pa.array((to_word - from_word).astype(np.int32))),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch["text"]):
            rows = batch.slice(piece.first, len(piece.bounds) - 1)
            found = {k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in _measure(piece).items()}
            yield pa.RecordBatch.from_pydict({k: rows[k] for k in ("doc_id", "text_hash", "host")} | found)


def _judged(docs: DataFrame, host: str, min_words: int, line_documents: int, line_share: float,
            line_documents_most: int) -> DataFrame:
    """``judged_documents`` with ``host`` and ``shared_at``, the places of the furniture among the lines with words."""
    texts = with_row_key(docs.withColumn("host", F.col(host)), "host")
    measured = stored(texts.mapInArrow(_measure_batches, _MEASURED), "measured")
    # Copies hold the same set of lines and count as one document.
    copies = F.xxhash64(F.array_sort(F.array_distinct("lines")))
    holders = (measured.select("host", copies.alias("lines_hash"), F.explode("lines").alias("line")).distinct()
                       .groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"))
                       .filter(F.col("holders") > line_documents))
    hosts = measured.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("documents"))
    limit = F.least(F.col("documents") * line_share, F.lit(line_documents_most))
    furniture = stored(holders.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).filter(F.col("holders") > limit)
                              .select(F.col("host").alias("_host"), F.col("line").alias("_line")), "shared-lines")
    # Repeated rows have the same lines at the same places, which count once.
    lost = (measured.select("doc_id", "text_hash", "host", F.posexplode(F.arrays_zip("lines", "line_words")).alias("at", "l"))
                    .join(furniture, F.col("host").eqNullSafe(F.col("_host")) & (F.col("l.lines") == F.col("_line")))
                    .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_host", "at", "l.line_words")
                    .distinct().groupBy("_id", "_hash", "_host")
                    .agg(F.sum("line_words").alias("lost"), F.collect_list("at").alias("shared_at")))
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
            & F.col("host").eqNullSafe(F.col("_host")))
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
    words_lost = F.coalesce("lost", F.lit(0))
    return (measured.drop("lines", "line_words").join(lost, same, "left")
                    .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                            "n_repeat_words", failed.alias("base_failed"), words_lost.alias("boilerplate_words"),
                            (~failed & (F.col("n_words") - words_lost >= min_words)).alias("kept"),
                            "host", "shared_at"))


def judged_documents(docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS,
                     line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE,
                     line_documents_most: int = LINE_DOCUMENTS_MOST) -> DataFrame:
    """Measures and verdict of every row.

    Returns ``doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, boilerplate_words, kept``. A null text has no
    words and fails; null hosts form one host. Texts with the same set of lines
    count as one document for the line limits, so a good text is not lost for
    having been copied.
    """
    return _judged(docs, host, min_words, line_documents, line_share, line_documents_most).drop("host", "shared_at")


def _without_lines(batches: Iterator[pa.RecordBatch], places: str) -> Iterator[pa.RecordBatch]:
    """Take the lines at the places in column ``places`` out of each ``text``."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for i in np.flatnonzero(batch[places].is_valid().to_numpy(zero_copy_only=False)).tolist():
            shared, at, left = set(batch[places][i].as_py()), 0, []
            for line in texts[i].split("\n"):
                full = bool(line.strip(" \t\n\v\f\r"))
                if not (full and at in shared):
                    left.append(line)
                at += full
            texts[i] = "\n".join(left)
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))
        yield batch.drop_columns([places])


def cleaned_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the rejected rows, and each ``text`` without its page furniture.

    All other columns are kept as they are; repeated rows stay once.
    """
    judged = _judged(docs, host, MIN_WORDS, LINE_DOCUMENTS, LINE_SHARE, LINE_DOCUMENTS_MOST).filter("kept")
    verdicts = judged.select("doc_id", "text_hash", F.col("host").alias(host), "shared_at").distinct()
    places = unused_name(docs, "shared_at")
    found = docs.alias("d").join(verdicts.alias("k"), row_matches(host)).select("d.*", F.col("k.shared_at").alias(places))
    return rows_once(docs, found).mapInArrow(partial(_without_lines, places=places), docs.schema)


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rejected rows, all columns kept; repeated rows stay once."""
    return keep_rows(docs, judged_documents(docs).filter("kept").select("doc_id", "text_hash"))
