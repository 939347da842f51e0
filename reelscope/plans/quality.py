"""Data-quality checks over the raw catalog: profiles, quarantine and orphans.

The raw dumps are dirty by nature (NULLs, padding, unparsable numbers,
repeated rows, keys that point nowhere). These jobs measure and isolate that
dirt without changing the analyses' own cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import list_items, parse_double, parse_int
from reelscope.functions.columns import DOUBLE_PATTERN, INT_PATTERN
from reelscope.sources.catalog import Catalog
from reelscope.sources.schemas import DOUBLE_COLUMNS, INT_COLUMNS, RAW_SCHEMAS

SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, NULLs, blanks, padded values and unparsable values.

    A single aggregation pass computes every counter of every column; the
    wide result row is then turned into one row per column.
    """
    ints = set(INT_COLUMNS.get(table, ()))
    doubles = set(DOUBLE_COLUMNS.get(table, ()))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        stripped = F.btrim(col, F.lit(" \t\n\x0b\f\r"))
        blank = col.isNotNull() & (stripped == "")
        padded = col.isNotNull() & (F.length(stripped) < F.length(col))
        trimmed = F.trim(col)
        if c in ints:
            bad = col.isNotNull() & ~blank & ~trimmed.rlike(INT_PATTERN) | (
                col.isNotNull() & ~blank & trimmed.rlike(INT_PATTERN) & trimmed.try_cast("int").isNull())
        elif c in doubles:
            bad = col.isNotNull() & ~blank & ~trimmed.rlike(DOUBLE_PATTERN)
        else:
            bad = F.lit(False)
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), F.count_if(blank).alias(f"b{i}"),
                 F.count_if(padded).alias(f"p{i}"), F.count_if(bad).alias(f"u{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"),
                     F.col(f"b{i}").alias("blanks"), F.col(f"p{i}").alias("padded"),
                     F.col(f"u{i}").alias("unparsable"))
            for i, c in enumerate(df.columns)]
    return (wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("_c"))
                .select(F.lit(table).alias("table"), "_c.column", "rows", "_c.nulls",
                        "_c.blanks", "_c.padded", "_c.unparsable"))


def catalog_quality_profile(cat: Catalog) -> DataFrame:
    """Column profiles of all six raw tables."""
    out = None
    for name, df in cat.tables().items():
        prof = column_profile(df.select(*RAW_SCHEMAS[name].names), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def classify_ratings(title_ratings: DataFrame) -> DataFrame:
    """Every ratings row with its parsed values and the first failing check, if any."""
    r_raw, v_raw = F.col("averageRating"), F.col("numVotes")
    rating, votes = parse_double(r_raw), parse_int(v_raw)
    reason = (F.when(r_raw.isNull(), "missing_rating")
               .when(v_raw.isNull(), "missing_votes")
               .when(rating.isNull(), "bad_rating")
               .when(votes.isNull() | (votes < 0), "bad_votes")
               .when((rating < 1) | (rating > 10), "rating_out_of_range"))
    return title_ratings.select("tconst", r_raw.alias("averageRatingRaw"),
                                v_raw.alias("numVotesRaw"), rating.alias("rating"),
                                votes.alias("votes"), reason.alias("reason"))


def quarantine_ratings(title_ratings: DataFrame, out_root: str) -> DataFrame:
    """Write valid typed ratings to ``<out_root>/clean`` and failing rows, with their
    reason, to ``<out_root>/quarantine``; return every row as written."""
    from reelscope.session import claim_output_root

    spark = title_ratings.sparkSession
    out_root = claim_output_root(spark, out_root)
    clean_path, quarantine_path = f"{out_root}/clean", f"{out_root}/quarantine"
    classified = classify_ratings(title_ratings)
    classified.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(quarantine_path))


def orphan_ratings(cat: Catalog) -> DataFrame:
    """Rated keys missing from the title table, with their ratings row counts."""
    return (cat.title_ratings.join(cat.title_basics.select("tconst"), "tconst", "left_anti")
               .groupBy("tconst").agg(F.count(F.lit(1)).alias("rows")))


def orphan_episode_parents(cat: Catalog) -> DataFrame:
    """Episode parents that are absent from the title table or are not series."""
    parents = cat.title_episode.groupBy("parentTconst").agg(F.count(F.lit(1)).alias("episodes"))
    types = cat.title_basics.select(F.col("tconst").alias("parentTconst"),
                                    F.col("titleType").alias("parentType"), F.lit(True).alias("_found"))
    j = parents.join(types, "parentTconst", "left")
    return (j.filter(F.col("_found").isNull() | ~F.coalesce(F.col("parentType").isin(*SERIES_TYPES),
                                                            F.lit(False)))
             .select("parentTconst", "parentType", "episodes"))


def dangling_person_refs(cat: Catalog) -> DataFrame:
    """Director and writer keys in crew lists with no person row."""
    def role_items(col: str, role: str) -> DataFrame:
        return (cat.title_crew.filter(F.col(col).isNotNull())
                .select(F.lit(role).alias("role"), "tconst",
                        F.explode(list_items(col)).alias("nconst"))
                .filter(F.col("nconst") != ""))

    refs = role_items("directors", "director").unionByName(role_items("writers", "writer"))
    return (refs.join(cat.name_basics.select("nconst"), "nconst", "left_anti")
                .groupBy("role", "nconst").agg(F.count_distinct("tconst").alias("titles")))


def conflicting_ratings(cat: Catalog) -> DataFrame:
    """Titles with several ratings rows, and whether the copies disagree."""
    version = F.struct(F.coalesce(F.col("averageRating"), F.lit("\\N")).alias("r"),
                       F.col("averageRating").isNull().alias("rn"),
                       F.coalesce(F.col("numVotes"), F.lit("\\N")).alias("v"),
                       F.col("numVotes").isNull().alias("vn"))
    return (cat.title_ratings.groupBy("tconst")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("distinctVersions"))
            .filter(F.col("rows") >= 2)
            .withColumn("conflicting", F.col("distinctVersions") > 1))


def life_span_anomalies(cat: Catalog) -> DataFrame:
    """People whose birth or death year is unparsable, or who died before birth."""
    nb = cat.name_basics
    by, dy = parse_int("birthYear"), parse_int("deathYear")
    problem = (F.when(F.col("birthYear").isNotNull() & by.isNull(), "bad_birth")
                .when(F.col("deathYear").isNotNull() & dy.isNull(), "bad_death")
                .when(dy < by, "death_before_birth"))
    return (nb.select("nconst", by.alias("birthYear"), dy.alias("deathYear"), problem.alias("problem"))
              .filter(F.col("problem").isNotNull()))


def title_text_issues(cat: Catalog, long_text: int = 200) -> DataFrame:
    """Titles whose primary title has quotes, padding, non-ASCII text or extreme length."""
    t = F.col("primaryTitle")
    flags = cat.title_basics.select(
        "tconst", F.char_length(t).alias("length"),
        t.contains('"').alias("hasQuote"),
        t.rlike(r"^\s|\s$").alias("padded"),
        t.rlike(r"[^\x00-\x7F]").alias("nonAscii"),
        (F.char_length(t) > long_text).alias("longText"))
    any_flag = F.col("hasQuote") | F.col("padded") | F.col("nonAscii") | F.col("longText")
    return flags.filter(any_flag)
