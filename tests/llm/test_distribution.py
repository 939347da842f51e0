"""Shards and source mixes: their laws, on rows with nulls, repeats and empty tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelscope.llm import mixing, sharding
from tests.llm.corpus_rows import documents, odd_texts, words


def test_shards_are_even_gapless_and_proportional(spark):
    texts = [*odd_texts(), *((500 + i, " ".join(words(i, 5))) for i in range(400))]
    rows = sharding.interleaved_shards(documents(spark, texts), 8).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    each = Counter((r.source, r.shard) for r in rows)
    for source in {r.source for r in rows}:
        counts = [each[source, s] for s in range(8)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(documents(spark, texts).limit(0), 8).count() == 0


def test_sources_of_one_row_are_spread_over_all_shards(spark):
    docs = documents(spark, [(i, " ".join(words(i, 5))) for i in range(1200)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 400, F.concat(F.lit("site"), "doc_id")).otherwise(F.lit("large")))
    small = Counter(r.shard for r in sharding.interleaved_shards(docs, 8).collect() if r.source != "large")
    assert all(25 <= small[s] <= 75 for s in range(8))


def test_shards_do_not_depend_on_the_ranges(spark, monkeypatch):
    docs = documents(spark, odd_texts())
    whole = sorted(map(str, sharding.interleaved_shards(docs, 4).collect()))
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 3)
    ranged = sorted(map(str, sharding.interleaved_shards(docs.repartition(5), 4).collect()))
    assert whole == ranged


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 200), ("c", 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3 and 1 again for null. b and c stop at 30 and 0; a and null share 1180 evenly,
    # null stops at 590 of at most 600.
    assert found == {"a": 590.0, "b": 30.0, "c": 0.0, None: 590.0}


def test_mix_meets_targets_within_one_document(spark):
    texts = [*odd_texts()[3:9], *((500 + i, " ".join(words(i, 10 + i % 40))) for i in range(700))]
    docs = documents(spark, texts)
    rows = mixing.mixed_copies(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 3 for r in rows)
    taken, most, target = Counter(), Counter(), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        most[r.source] = max(most[r.source], r.size)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= most[s] for s in target)
    assert sorted(map(str, mixing.mixed_copies(docs.repartition(7)).collect())) == sorted(map(str, rows))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
