"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last returns where each document's tokens lie.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from ledgerloom.plans.workspace import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds ordinary."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.ordinary_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 % or more."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark texts, also in re-parameterised form."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its share of words."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in searchable shards; returns each document's place in them."""
    return token_files.write_and_read(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
