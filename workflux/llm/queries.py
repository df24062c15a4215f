"""The corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workflux.llm import near_duplicates as near
from workflux.llm import credentials, decontamination, language_model, licences, packing, page_text, quality, repeated_passages, repetition, sharding


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int) -> Column:
    """A fixed part of the documents, from 0 to parts - 1, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near.near_duplicate_classes(_table(spark, folder, "documents"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and whether it is kept."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents, and where."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labels."""
    scores = quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _part(5) != 0)
    return scores.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences; the vocabulary lies in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.piece_checksum(packing.packed_sequences(_table(spark, folder, "documents"), vocabulary))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes; with one more shard, documents would move."""
    shards = sharding.kd_tree_shards(_table(spark, folder, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, with a digest of those that count by themselves."""
    spans = credentials.find_credentials(_table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, credentials.STRONG), F.sha2(credentials.span_list(strong), 256).alias("base_sha256"), credentials.span_list(F.col("spans")).alias("spans"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence texts and notices in documents."""
    return licences.licence_notices(_table(spark, folder, "documents"))


def main_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learnt from six sevenths of them."""
    scores = language_model.language_model_scores(_table(spark, folder, "documents"), _part(7) != 2)
    return scores.select("doc_id", (_part(7) == 2).alias("held_out"), *scores.columns[1:])


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold, as a digest."""
    kept = repeated_passages.without_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
