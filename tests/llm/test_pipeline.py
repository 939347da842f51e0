"""The whole corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

import corpus_pipeline
from reelscope.llm import exact_dedup, mixing, near_dedup, quality_rules
from tests.llm.corpus_rows import documents, odd_texts, words

CLASHING = ("_id", "_hash", "_source", "_copies", "_shared_at", "text_hash", "copies", "rows", "turn", "kept")


def _clashing(spark, texts):
    return documents(spark, texts).selectExpr("*", *[f"{i} AS {name}" for i, name in enumerate(CLASHING)])


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates,
                                  quality_rules.cleaned_documents, quality_rules.drop_poor_documents, mixing.mix_sources])
def test_all_columns_survive_each_stage(spark, drop):
    docs = _clashing(spark, odd_texts())
    docs = docs.unionByName(docs.limit(9))
    left = drop(docs)
    assert left.schema.names == docs.schema.names
    rows = left.collect()
    assert rows and all(r[name] == i for r in rows for i, name in enumerate(CLASHING))
    assert drop(docs.limit(0)).count() == 0


def test_repeated_rows_share_the_planned_copies(spark):
    docs = documents(spark, [(i // 7, " ".join(words(i // 7, 30))) for i in range(300)])
    planned = Counter()
    for r in mixing.mixed_copies(docs).collect():
        planned[r.doc_id, r.source] += r.copies
    taken = Counter((r.doc_id, r.source) for r in mixing.mix_sources(docs).collect())
    assert taken == Counter({key: n for key, n in planned.items() if n})


def test_pipeline(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = _clashing(spark, odd_texts())
    docs.unionByName(docs.limit(9)).write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "n_pieces", "ids"]
    ids = {r.doc_id for r in encoded.collect()}
    # Of the equal texts 1 and 2 and their near copy 3 at most one is left; short and blank texts are gone.
    assert len(ids & {1, 2, 3}) <= 1 and not ids & {4, 5, 6, 7, 8, 13} and len(ids) > 15

    empty = tempfile.mkdtemp(prefix="corpus-")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
