"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelscope.llm import exact_dedup, near_dedup, repeated_spans
from tests.llm.corpus_rows import documents, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("block_bytes", [4096, 7])
def test_exact_groups(spark, block_bytes):
    texts = odd_texts()
    found = exact_dedup.exact_duplicates(documents(spark, texts), block_bytes).collect()
    distinct = {(i, t or "") for i, t in texts}
    sizes = Counter(t for _, t in distinct)
    keep = {t: max((i for i, u in distinct if u == t and i is not None), default=None) for t in sizes}
    expected = sorted((str(i), str(keep[t]), sizes[t], i == keep[t]) for i, t in distinct)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == expected


def test_drop_exact_duplicates_keeps_columns_and_one_row_each(spark):
    docs = documents(spark, odd_texts())
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t in odd_texts()})
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def _near_components(texts, words_each, percent):
    lower = {i: i + 32 for i in range(65, 91)}
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k:k + words_each]) for k in range(max(1, len(w) - words_each + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(3)
    base = words(5, 120)
    texts = [(i, t) for i, t in odd_texts() if i is not None]
    for i in range(60):  # a group of near copies larger than a node, each with its own changes
        changed = list(base)
        for _ in range(pick.randrange(1, 5)):
            changed[pick.randrange(120)] = f"c{pick.randrange(9999)}"
        texts.append((1000 + i, " ".join(changed)))
    for i, (_, copy) in enumerate(texts[-20:]):  # each near one of these copies, but not near most others
        outer = copy.split(" ")
        for k in range(3):
            outer[20 + 40 * k] = f"o{i}-{k}"
        texts.append((2000 + i, " ".join(outer)))
    found = near_dedup.near_duplicates(documents(spark, texts), 3, 85, node_documents=16).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _near_components(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_comparisons_grow_in_proportion_to_a_group(spark):
    def rows(n):
        node = spark.range(n).selectExpr("1L AS node", f"{n}L AS size", "id AS set_id")
        return near_dedup._blocks(node, 64).count()

    assert rows(64) == 64
    assert rows(64_000) < 1.2 * 64_000


def test_near_duplicates_without_rows_or_ids(spark):
    docs = documents(spark, odd_texts())
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    assert near_dedup.drop_near_duplicates(docs).filter("doc_id IS NULL").count() == 1


@pytest.mark.parametrize("bucket_contexts", [20_000, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, bucket_contexts):
    monkeypatch.setattr(repeated_spans, "BUCKET_CONTEXTS", bucket_contexts)
    passage, length = " ".join(words(9, 30)), 60
    texts = [*odd_texts(), *((200 + i, f"{' '.join(words(300 + i, 20))} {passage[i:]} tail{i}") for i in range(12)),
             (300, f"{passage} middle {passage}"), (301, "ab" * 200)]
    bodies = [(t or "").encode() for _, t in texts]
    seen = Counter(b[k:k + length] for b in bodies for k in range(len(b) - length + 1))
    expected = []
    for (i, _), b in zip(texts, bodies, strict=True):
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.append((str(i), len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    found = repeated_spans.without_repeats(documents(spark, texts), length).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
