"""Entries under different keys that are the same person.

Two entries are compared where they share something: a title they are known for, or
their birth year and last name, each with the first letter of the name. How
much each agreement or disagreement says is learned from the pairs themselves,
without any known matches: expectation maximisation splits the patterns of
agreement into those of the same and of different people.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import distinct_items
from reelscope.operators.graph import connected_components
from reelscope.session import reliable_checkpoint

# Levels of agreement: 0 differs, 1 unknown, higher ones agree.
LEVELS = {"name": 4, "birth": 3, "death": 3, "professions": 3, "titles": 3}
SURE = 0.95


def _comparable(entries: DataFrame) -> DataFrame:
    """``id, e``, the values that are compared, and ``block``, once for each thing to be found by."""
    name = F.lower(F.trim("primaryName"))
    titles = F.coalesce(distinct_items("knownForTitles"), F.array().cast("array<string>"))
    initial = F.substring(name, 1, 1)
    blocks = F.concat(F.transform(titles, lambda t: F.concat(initial, F.lit("|"), t)),
                      F.array(F.concat(initial, F.lit("|"), F.col("birthYear"), F.lit("|"), F.substring_index(name, " ", -1))))
    values = F.struct(name.alias("name"), F.trim("birthYear").alias("birth"), F.trim("deathYear").alias("death"),
                      F.array_sort(distinct_items("primaryProfession")).alias("professions"), titles.alias("titles"))
    return entries.select(F.col("entryId").alias("id"), values.alias("e"), F.explode(F.array_compact(blocks)).alias("block"))


def _agreement(a: Column, b: Column) -> list[Column]:
    """The level of agreement of each part of two entries."""
    def same(part: str) -> Column:
        return F.when(a[part] == b[part], 2).when(a[part] != b[part], 0).otherwise(1).alias(part)

    apart = F.levenshtein(a["name"], b["name"], 2)
    name = F.when(a["name"] == b["name"], 3).when(apart.between(0, 1), 2).when(apart == 2, 1).otherwise(0)
    shared = F.size(F.array_intersect(a["titles"], b["titles"]))
    fewer = F.least(F.size(a["titles"]), F.size(b["titles"]))
    titles = F.when(fewer == 0, 1).when(shared == fewer, 2).otherwise(0)
    return [name.alias("name"), same("birth"), same("death"), same("professions"), titles.alias("titles")]


def match_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """For each pattern of agreement, the chance that such a pair is one person.

    ``patterns`` has one row of levels for each pattern and ``counts`` how many pairs
    show it. The levels are taken to be independent within each of the two kinds of pairs.
    """
    share = 0.5
    same = [np.arange(1, n + 1) / np.arange(1, n + 1).sum() for n in LEVELS.values()]
    other = [levels[::-1] for levels in same]
    chance = np.zeros(len(patterns))
    for _ in range(rounds):
        alike = share * np.prod([levels[patterns[:, i]] for i, levels in enumerate(same)], axis=0)
        unlike = (1 - share) * np.prod([levels[patterns[:, i]] for i, levels in enumerate(other)], axis=0)
        chance = alike / (alike + unlike)
        for kinds, weight in ((same, counts * chance), (other, counts * (1 - chance))):
            for i, n in enumerate(LEVELS.values()):
                seen = np.bincount(patterns[:, i], weight, n) + 0.01  # nothing is impossible
                kinds[i] = seen / seen.sum()
        share = np.clip((counts * chance).sum() / counts.sum(), 1e-6, 1 - 1e-6)
    return chance


def resolve_people(entries: DataFrame) -> DataFrame:
    """``entryId, personId``: entries of one person share the lowest of their ids.

    ``entries`` holds ``entryId, primaryName, birthYear, deathYear, primaryProfession,
    knownForTitles``. Ids take no part in the comparison. Entries that share
    nothing with others stay alone. Only the patterns of agreement, a few hundred
    whatever the input, reach the driver.
    """
    found = _comparable(entries)
    pairs = found.alias("a").join(found.alias("b"), "block").filter("a.id < b.id")
    compared = reliable_checkpoint(pairs.select(F.col("a.id").alias("first"), F.col("b.id").alias("second"),
                                                *_agreement(F.col("a.e"), F.col("b.e"))).distinct())
    seen = compared.groupBy(*LEVELS).count().orderBy(*LEVELS).collect()
    if not seen:
        return entries.select("entryId", F.col("entryId").alias("personId"))
    chances = match_chances(np.array([r[:-1] for r in seen]), np.array([r[-1] for r in seen], dtype=float))
    sure = [tuple(r[:-1]) for r, chance in zip(seen, chances, strict=True) if chance >= SURE]
    matching = entries.sparkSession.createDataFrame(sure, ", ".join(f"{part} int" for part in LEVELS))
    links = compared.join(F.broadcast(matching), list(LEVELS)).withColumn("group", F.struct("first", "second"))
    members = links.select("group", F.explode(F.array("first", "second")).alias("node"))
    people = connected_components(members).withColumnRenamed("node", "entryId")
    return (entries.select("entryId").join(people, "entryId", "left")
                   .select("entryId", F.coalesce("component", "entryId").alias("personId")))
