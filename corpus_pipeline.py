"""From raw documents to training sequences, in stages that each read what the last one wrote.

Documents of low quality go first, then all but one of each group of near duplicates, then those that hold benchmark
items. Secrets in the rest are masked, and the texts are packed into sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflux.llm import credentials, decontamination, near_duplicates, packing, quality
from workflux.session import new_run_folder


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as one value, so that its columns can have any names, with a `row_key` from its id and text.

    The stages judge rows by this key: a missing id is as good as any, and documents that share one are judged apart.
    """
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    return docs.select(key.alias("row_key"), "doc_id", "text", F.struct("*").alias("row"))


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The rows that were not `found`, as they came."""
    return keyed.join(found.select("row_key").distinct(), "row_key", "left_anti").select("row.*")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    keyed, labels = _keyed(docs), spark.read.parquet(f"{folder}/labels.parquet")
    labels = labels.join(keyed.select("row_key", "doc_id"), "doc_id").select("row_key", "quality").dropDuplicates(["row_key"])
    scores = quality.quality_scores(keyed, labels, id_column="row_key")
    return _without(keyed, scores.where(F.col("score") < quality.ACCEPTED))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    One without an id stays if its class has no document with an id.
    """
    keyed = _keyed(docs)
    classes = near_duplicates.near_duplicate_classes(keyed, "row_key").select("row_key", "class_id").distinct()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = keyed.select("row_key", "doc_id").join(classes, "row_key").groupBy("class_id").agg(F.min_by("row_key", place).alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    keyed = _keyed(docs)
    return _without(keyed, decontamination.benchmark_leaks(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column="row_key"))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; `n_chars` follows the text."""
    keyed = _keyed(docs)
    spans = credentials.find_credentials(keyed, "row_key").where(F.size("spans") > 0).dropDuplicates(["row_key"])
    text = credentials.redacted(F.col("text"), F.col("spans"))
    masked = F.col("row").withField("text", text).withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return keyed.join(spans, "row_key", "left").select(F.when(F.col("spans").isNull(), F.col("row")).otherwise(masked).alias("row")).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, with their token ids and places in the training sequences."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scan", masked_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written to the shared work folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
