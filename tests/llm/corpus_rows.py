"""Small made-up corpora with odd rows: nulls, empty and repeated texts, clashing column names."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, name string, size int"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], sources: int = 3) -> DataFrame:
    """Rows of the documents table; ``name`` and ``size`` clash with names the operators use."""
    rows = [(i, t, "en", None if k % 7 == 6 else f"s{k % sources}", len(t or ""), "x", k)
            for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    long = " ".join(words(2, 4000))
    return [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "),
            (7, "one two"), (8, "one two"), (9, long), (10, long + " end"), (None, "no id here at all"),
            (None, "no id here at all"), (11, "Ünïcode ▁ 日本語 text 🙂 with\nlines\n\nand  spaces "), (12, "a" * 5000),
            (13, "ONE two"), *((20 + i, " ".join(words(100 + i, 40))) for i in range(30))]
