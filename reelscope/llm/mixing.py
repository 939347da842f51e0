"""Mixing sources to target weights by dependent rounding of copy counts.

A source whose target is 1.3 times its size should appear 1.3 times: every
document once, and a random three tenths of the words once more. Each document
starts with the fractional part as its probability of an extra copy. The
pivotal method then takes two documents at a time and moves words from one to
the other, in a random direction whose expected effect is nil, until one of the
two probabilities is 0 or 1. The expected number of copies of every document is
exact, and the words taken from a source miss the target by less than one
document.

The pairing runs as a reduction tree. Documents are dealt into small groups,
each group settles all of its members but one, and the ones left over form the
groups of the next level.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.storage import row_matches, stored, unused_name, with_row_key

GROUP_ROWS = 32
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source contributes: ``source, source_size, target``.

    ``sizes`` holds ``source`` and ``source_size``. Sources in code point order,
    null last, get the weights in turn and share the total size by weight. A
    target stops at ``max_repeats`` times the source's size; the excess goes to
    the others by weight. That is the level at which targets of
    ``least(cap, weight * level)`` add up to the total.
    """
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
                    .withColumn("cap", F.col("source_size") * max_repeats)
                    .withColumn("full_at", F.col("cap") / F.col("weight")))
    # Sources fill up in the order of full_at. With those before a source full,
    # the level is what remains for the rest divided by their weights.
    filling = Window.partitionBy(F.lit(0)).orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    levels = weighed.withColumn("level", (total - full) / rest)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (levels.withColumn("_level", level)
                  .select("source", "source_size",
                          F.least(F.col("cap").cast("double"),
                                  F.coalesce(F.col("weight") * F.col("_level"), F.col("cap").cast("double")))
                          .alias("target")))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _moved(c: Column, x: Column, seed: Column) -> Column:
    """Move words between documents ``c`` and ``x`` until one has none or all of its own.

    Either c gives as much as it can, or it takes as much as it can. The
    chances are such that neither gains on average.
    """
    give = F.least(c["mass"], x["size"] - x["mass"])
    take = F.least(x["mass"], c["size"] - c["mass"])
    draw = F.shiftrightunsigned(F.xxhash64(seed, c["doc_id"], c["text_hash"], x["doc_id"], x["text_hash"]),
                                11) * F.lit(2.0 ** -53)
    flow = F.when(draw * (give + take) < take, -give).otherwise(take)
    return _bind(flow, lambda f: F.struct(c.withField("mass", c["mass"] + f).alias("c"),
                                          x.withField("mass", x["mass"] - f).alias("x")))


def _is_settled(d: Column) -> Column:
    return F.least(d["mass"], d["size"] - d["mass"]) <= d["size"] * 1e-9


def _settle(members: Column, seed: Column) -> Column:
    """Fold over a group: ``done`` holds its settled documents, ``left`` the last one."""
    first, rest = F.element_at(members, 1), F.slice(members, 2, F.size(members))
    start = F.struct(F.slice(members, 1, 0).alias("done"), first.alias("left"))

    def step(state: Column, x: Column) -> Column:
        return _bind(_moved(state["left"], x, seed), lambda pair: F.struct(
            F.array_append(state["done"], F.when(_is_settled(pair["c"]), pair["c"]).otherwise(pair["x"]))
            .alias("done"),
            F.when(_is_settled(pair["c"]), pair["x"]).otherwise(pair["c"]).alias("left")))

    return F.aggregate(rest, start, step)


def _rounded(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """Round the ``mass`` of every row to none or all of its ``size``.

    ``rows`` holds ``source, groups, doc_id, text_hash, size, mass``, where
    ``groups`` is the number of groups that the source is dealt into, and the
    argument the largest of these.
    """
    settled, level = [], 0
    while True:
        salt = F.lit(seed + 1 + level)
        dealt = F.pmod(F.xxhash64(salt, "doc_id", "text_hash"), F.col("groups"))
        member = F.struct(F.xxhash64(F.lit(seed), "doc_id", "text_hash").alias("turn"),
                          "doc_id", "text_hash", "size", "mass")
        ends = stored(rows.groupBy("source", "groups", dealt.alias("group"))
                          .agg(F.sort_array(F.collect_list(member)).alias("members"))
                          .select("source", "groups", _settle(F.col("members"), salt).alias("end")),
                      f"mixing-{level}")
        settled.append(ends.select("source", F.explode("end.done").alias("d")))
        left = ends.select("source", "groups", F.col("end.left").alias("d"))
        if groups == 1:
            # One document of each source has a fraction of its words left: a draw decides.
            draw = F.shiftrightunsigned(F.xxhash64(salt, "d.doc_id", "d.text_hash"), 11) * F.lit(2.0 ** -53)
            whole = F.when(draw * F.col("d.size") < F.col("d.mass"), F.col("d.size")).otherwise(F.lit(0.0))
            settled.append(left.select("source", F.col("d").withField("mass", whole).alias("d")))
            return reduce(DataFrame.unionByName, settled).select("source", "d.*").drop("turn")
        rows = left.select("source", F.ceil(F.col("groups") / GROUP_ROWS).alias("groups"), "d.*").drop("turn")
        level, groups = level + 1, math.ceil(groups / GROUP_ROWS)


def mixed_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                 seed: int = 23) -> DataFrame:
    """How often the mix repeats every document.

    Returns ``doc_id, text_hash, source, size, source_size, target, copies``,
    one row for each row of ``docs``; ``size`` counts words, a null text has
    none. A null source is a source of its own. Sources without words have
    target 0 and copies 0. Reruns give the same copies; an empty table gives
    an empty result.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("double")
    sized = stored(with_row_key(docs.select("doc_id", "text", "source"), "source")
                   .select("doc_id", "text_hash", "source", words.alias("size")), "mixing-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = stored(targets.join(sizes.select(F.col("source").alias("_s"), "rows"),
                               F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
                         .withColumn("whole", F.floor(ratio + 1e-12))
                         .withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
                         .withColumn("groups", F.ceil(F.col("rows") / GROUP_ROWS)), "mixing-plan")
    groups = plan.agg(F.max("groups")).first()[0] or 1
    keyed = plan.withColumnRenamed("source", "_source")
    rows = (sized.join(keyed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                 .withColumn("mass", F.col("size") * F.col("part")))
    columns = ["source", "doc_id", "text_hash", "size", "mass"]
    plain = rows.filter("mass <= 0").select(*columns)
    rounded = _rounded(rows.filter("mass > 0").select("groups", *columns), groups, seed)
    extra = F.when(F.col("mass") * 2 > F.col("size"), 1).otherwise(0)
    return (plain.unionByName(rounded)
                 .join(keyed, F.col("source").eqNullSafe(F.col("_source")))
                 .select("doc_id", "text_hash", "source", F.col("size").cast("bigint").alias("size"),
                         F.col("source_size").cast("bigint").alias("source_size"), "target",
                         (F.col("whole") + extra).cast("int").alias("copies")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                seed: int = 23) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, all columns kept.

    Rows that repeat ``doc_id``, text and source are numbered and take their
    copies in turn, so the mix has exactly the planned number of words.
    """
    copies = stored(mixed_copies(docs, weights, max_repeats, seed).groupBy("doc_id", "text_hash", "source")
                    .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).filter("copies > 0"),
                    "mixing-copies")
    taken, rows, turn = (unused_name(docs, name) for name in ("copies", "rows", "turn"))
    found = (docs.alias("d").join(copies.alias("k"), row_matches("source"))
                 .select("d.*", F.col("k.copies").alias(taken), F.col("k.rows").alias(rows)))
    once = found.withColumn(turn, F.lit(1))
    if not copies.filter("rows > 1").isEmpty():
        alike = Window.partitionBy("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))), "source").orderBy(F.lit(0))
        again = found.filter(F.col(rows) > 1).withColumn(turn, F.row_number().over(alike))
        once = once.filter(F.col(rows) == 1).unionByName(again)
    share = F.floor(F.col(taken) / F.col(rows)) + (F.col(turn) <= F.col(taken) % F.col(rows)).cast("int")
    return once.withColumn(turn, F.explode(F.array_repeat(F.lit(0), share.cast("int")))).drop(taken, rows, turn)
