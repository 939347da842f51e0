"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    exact_dedup, html_text, mixing, near_dedup, piece_encoding, quality_rules, repeated_spans, sharding,
    source_divergence, toxicity, url_filter)
from reelscope.llm.storage import with_row_key

# Made-up sites of the web pages: what may be taken from them, and what not.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of identical texts."""
    docs = _documents(spark, folder)
    found = exact_dedup.exact_duplicates(docs).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    digests = with_row_key(docs).select("doc_id", "text_hash", F.sha2("text", 256).alias("text_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return digests.join(found, same).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts that all hold the sources in proportion."""
    placed = sharding.interleaved_shards(_documents(spark, folder), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    mixed = mixing.mixed_copies(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.judged_documents(_documents(spark, folder)).drop("text_hash")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.train_toxicity(docs.filter(~held_out), labels)
    return (toxicity.toxicity_scores(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, folder), words_each=3, percent=85).drop("text_hash")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and other furniture."""
    texts = html_text.extracted_texts(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that also occur elsewhere, and the text that is left.

    A cut may split a character; its loose bytes show as replacement characters in ``text``.
    """
    kept = repeated_spans.without_repeats(_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a model from the folder TOKENIZER_DIR."""
    model = piece_encoding.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = piece_encoding.encoded_texts(_documents(spark, folder), model)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids")


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the 200 most telling words of each."""
    return source_divergence.source_divergence(_documents(spark, folder), min_docs=3, top_terms=200)


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its address and its aliases."""
    return url_filter.url_verdicts(spark.read.parquet(f"{folder}/pages.parquet"), SITE_RULES)
