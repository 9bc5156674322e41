"""Corpus preparation, from raw documents to token ids, in stages that each write Parquet.

Every stage reads all that its predecessor kept. A run that stops can be started again;
each run writes into a folder of its own beside the session's checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm import decontamination, jaccard_join, quality_classifier, secret_scan, tokenizer
from examforge.llm.common import checkpointed, documents, with_ids
from examforge.sources.storage import checkpoint_root


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.classify(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five words, similarity 0.8): the smallest doc_id."""
    groups = jaccard_join.linked_components(docs)
    others = checkpointed(groups.where("doc_id != component_id").select("doc_id").distinct())
    kept = with_ids(docs, others, "left_anti")
    again = checkpointed(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if again.isEmpty():
        return kept
    return with_ids(kept, again, "left_anti").union(with_ids(kept, again, "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other numbers or names."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return with_ids(docs, checkpointed(leaks.select("doc_id").distinct()), "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    clean = secret_scan.redact(docs, secret_scan.new_ledger(spark))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: the training data."""
    return tokenizer.encode_documents(docs, tokenizer.default_vocabulary()).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
