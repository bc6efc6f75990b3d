"""Prepare a training corpus: from raw documents to encoded training rows.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on.  ``run`` writes every stage's result and reads it back, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import bpe_codec, jaccard_join, mixing, quality, secrets
from pricelake.llm.text import materialize, written_order


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or are probably bad."""
    return quality.judge_quality(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 5-word shingles, similarity of 80 % or more."""
    return jaccard_join.one_of_each(docs, row_id=written_order(docs), shingle=5, percent=80)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside the texts; no document is dropped."""
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets, in training order."""
    return mixing.training_order(docs, written_order(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every text by its token ids and add its ``position``; rows are sorted by it, in training order."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.TOKENIZER_FILE)
    position = written_order(docs)
    numbered = docs.withColumn("position", F.monotonically_increasing_id() if position is None else position)
    encoded = bpe_codec.encode_documents(numbered, tokenizer).drop("text")
    return encoded.repartitionByRange("position").sortWithinPartitions("position")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("secrets", remove_secrets),
    ("source mix", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; ``position`` gives the training order."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs.select("position", "doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")
