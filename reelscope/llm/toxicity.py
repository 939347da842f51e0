"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only some toxic documents are known; all other text is unlabelled rather than
clean. The classifier is a logistic model over word features that minimises
the non-negative positive-unlabelled risk: the share of toxic text in the
unlabelled set (the class prior) corrects the loss of calling it clean, and the
corrected part is kept from going below zero, which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import with_row_key
from reelscope.llm.textbytes import Piece, pieces, range_hash, range_sums

FEATURE_BITS = 20
STEM_BYTES = 6
# Training uses at most this many documents of either kind, picked by a hash of their id.
MAX_EXAMPLES = 4000
# A word is a feature if at least so many confirmed examples hold it, and so many
# times as large a share of them as of clean documents.
MIN_EXAMPLES_WITH_WORD = 3
MIN_LIFT = 4.0


@dataclass
class ToxicityModel:
    """Weights of hashed word features and the intercept."""

    weights: np.ndarray
    bias: float


def _features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: words and word beginnings in lower case, hashed."""
    starts, ends, first = piece.words()
    sums = range_sums(piece.data, lower=True)
    last = np.frombuffer(b".,;:!?", dtype=np.uint8)
    for _ in range(3):  # closing punctuation is not part of a word
        ends = ends - ((ends - starts > 1) & np.isin(piece.data[ends - 1], last))
    of_text = np.repeat(np.arange(len(piece.bounds) - 1, dtype=np.uint64), np.diff(first))
    whole = range_hash(sums, starts, ends)
    stem = range_hash(sums, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1)
    ids = np.concatenate([whole, stem]) >> np.uint64(64 - FEATURE_BITS)
    keys = np.unique((np.concatenate([of_text, of_text]) << np.uint64(FEATURE_BITS)) | ids)
    bounds = np.searchsorted(keys >> np.uint64(FEATURE_BITS), np.arange(len(piece.bounds)))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), bounds


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch["text"]):
            ids, bounds = _features(piece)
            yield pa.RecordBatch.from_pydict({
                "toxic": batch["toxic"].slice(piece.first, len(bounds) - 1),
                "features": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))})


def _fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300,
         rate: float = 0.1, decay: float = 3e-4) -> ToxicityModel:
    """Minimise the non-negative risk by Adam steps over all examples."""
    size = 1 << FEATURE_BITS
    in_toxic = np.bincount(np.concatenate(positive), minlength=size)
    in_other = np.bincount(np.concatenate(unlabelled), minlength=size)
    # The unlabelled documents hold toxic text too; less its part, the rest are the clean ones.
    in_toxic_share = in_toxic / len(positive)
    in_clean = np.maximum(in_other - prior * in_toxic_share * len(unlabelled), 0) + 1
    lifted = in_toxic_share > MIN_LIFT * in_clean / ((1 - prior) * len(unlabelled))
    frequent = np.flatnonzero((in_toxic >= MIN_EXAMPLES_WITH_WORD) & lifted)
    place = np.full(size, -1)
    place[frequent] = np.arange(len(frequent))
    rows, columns = [], []
    for i, features in enumerate([*positive, *unlabelled]):
        known = place[features]
        columns.append(known[known >= 0])
        rows.append(np.full(len(columns[-1]), i))
    row, column = np.concatenate(rows), np.concatenate(columns)
    n, p = len(positive) + len(unlabelled), len(positive)
    weights = np.zeros(len(frequent) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], n) + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        clean_loss = np.logaddexp(0, margin)
        # Loss of calling the unlabelled text clean, less the part owed to toxic text in it.
        corrected = clean_loss[p:].mean() - prior * clean_loss[:p].mean()
        pull = np.zeros(n)
        pull[:p] = prior * (toxic[:p] - 1) / p
        if corrected >= 0:
            pull[:p] -= prior * toxic[:p] / p
            pull[p:] = toxic[p:] / (n - p)
        else:  # overfitted: step back on the corrected part alone
            pull[:p] = prior * toxic[:p] / p
            pull[p:] = -toxic[p:] / (n - p)
        slope = np.append(np.bincount(column, pull[row], len(frequent)), pull.sum()) + decay * weights
        slope[-1] -= decay * weights[-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    full = np.zeros(size, dtype=np.float32)
    full[frequent] = weights[:-1]
    return ToxicityModel(full, float(weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None,
                   max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit on ``docs`` with the toxic rows of ``labels`` as confirmed examples.

    ``labels`` holds ``doc_id`` and ``toxic``; pass only rows that may be
    learned from. ``prior`` is the share of toxic text, by default the share
    among the labelled rows. At most ``max_examples`` confirmed and as many
    unlabelled documents are used, picked by a hash of ``doc_id``. Without any
    confirmed example the model gives every text the prior.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    turn = F.xxhash64("doc_id", F.lit(5))
    toxic = known.filter("toxic = 1").select("doc_id").distinct().orderBy(turn, "doc_id").limit(max_examples)
    others = (docs.select("doc_id").filter("doc_id IS NOT NULL")
                  .orderBy(F.xxhash64("doc_id", F.lit(6)), "doc_id").limit(max_examples))
    picked = toxic.withColumn("toxic", F.lit(1)).unionByName(others.withColumn("toxic", F.lit(0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
    found = texts.mapInArrow(_feature_batches, "toxic int, features array<int>").toArrow()
    kinds, lists = found["toxic"].to_numpy(), found["features"].combine_chunks()
    values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
    examples = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    positive = [e for e, kind in zip(examples, kinds, strict=True) if kind == 1]
    unlabelled = [e for e, kind in zip(examples, kinds, strict=True) if kind == 0]
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, dtype=np.float32), float(np.log(prior / (1 - prior))))
    return _fit(positive, unlabelled, prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``score`` (0 to 1) of every row's whole text.

    Null and empty texts have no features and score as the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in batches:
            for piece in pieces(batch["text"]):
                ids, bounds = _features(piece)
                sums = np.append(0.0, np.cumsum(weights[ids], dtype=np.float64))
                margin = sums[bounds[1:]] - sums[bounds[:-1]] + bias
                rows = batch.slice(piece.first, len(bounds) - 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "text_hash": rows["text_hash"],
                    "score": 1 / (1 + np.exp(-np.clip(margin, -30, 30)))})

    return with_row_key(docs).mapInArrow(score, "doc_id bigint, text_hash bigint, score double")
