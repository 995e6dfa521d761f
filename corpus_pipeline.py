"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the documents that the one before it kept, as a table written to shared
storage. All stages but the last return the columns of ``documents``; the last returns one row
for each time a document stands in the mix, numbered in ``repetition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.llm.corpus import staged, table
from tickscope.llm.decontamination import decontaminate
from tickscope.llm.mixing import repetitions, weighted_mix
from tickscope.llm.quality import keep_quality, train_quality
from tickscope.llm.secrets import redact_secrets
from tickscope.llm.simhash import one_of_each_group


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects, having learned from all labels."""
    return keep_quality(docs, train_quality(docs, table(spark, data_dir, "labels")), threshold=0.3)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=4, max_bits=4)


def benchmark_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a test item."""
    return decontaminate(docs, table(spark, data_dir, "benchmark"), threshold=0.8, length=5)


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts; no document is lost."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat the documents so that their sources meet the target weights."""
    return repetitions(weighted_mix(docs))


STAGES = [
    ("quality", quality_filter),
    ("near_duplicates", near_duplicate_filter),
    ("decontamination", benchmark_filter),
    ("secrets", secret_redaction),
    ("mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
