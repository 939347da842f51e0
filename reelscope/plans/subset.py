"""A small catalog for development, cut out of the whole one so that everything still joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.columns import list_items
from reelscope.operators.graph import connected_components
from reelscope.session import claim_output_root, reliable_checkpoint
from reelscope.sources.catalog import Catalog

# The column that names the title, for each table kept by title.
TITLE_KEYS = {"title_basics": "tconst", "title_ratings": "tconst", "title_crew": "tconst", "title_episode": "tconst",
              "title_akas": "titleId", "rating_feed": "tconst"}


def subset_titles(cat: Catalog, fraction: float, seed: int) -> DataFrame:
    """``tconst`` of about ``fraction`` of all works, each with all of its titles.

    A series and its episodes are one work, any other title is one of its own.
    A hash of the work's lowest key decides, so its size and content do not matter.
    """
    links = cat.title_episode.select(F.col("parentTconst").alias("group"), F.explode(F.array("parentTconst", "tconst")).alias("node"))
    works = connected_components(links.filter("group IS NOT NULL AND node IS NOT NULL")).withColumnRenamed("node", "tconst")
    draw = F.shiftrightunsigned(F.xxhash64(F.coalesce("component", "tconst"), F.lit(seed)), 11) * F.lit(2.0 ** -53)
    return cat.title_basics.select("tconst").distinct().join(works, "tconst", "left").filter(draw < fraction).select("tconst")


def write_subset(cat: Catalog, feed: DataFrame, out_root: str, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """Write the seven small tables under ``out_root`` and list their rows as ``table, id``.

    All rows of a kept title are kept unchanged, repeated ones too, and the people
    who direct or write one. The same seed gives the same subset.
    """
    spark = feed.sparkSession
    titles = reliable_checkpoint(subset_titles(cat, fraction, seed))
    tables = {**cat.tables(), "rating_feed": feed}
    kept = {name: tables[name].join(titles.select(F.col("tconst").alias(key)), key, "left_semi").select(*tables[name].columns)
            for name, key in TITLE_KEYS.items()}
    crew = kept["title_crew"].select(F.explode(F.array("directors", "writers")).alias("people"))
    people = crew.select(F.explode(list_items("people")).alias("nconst")).distinct()
    kept["name_basics"] = cat.name_basics.join(people, "nconst", "left_semi").select(*cat.name_basics.columns)

    out_root = claim_output_root(spark, out_root)
    rows = []
    for name, table in kept.items():
        path = f"{out_root}/{name}.parquet"
        table.write.mode("overwrite").parquet(path)
        key = TITLE_KEYS.get(name, "nconst")
        rows.append(spark.read.schema(table.schema).parquet(path).select(F.lit(name).alias("table"), F.col(key).alias("id")))
    return reduce(DataFrame.unionByName, rows)
