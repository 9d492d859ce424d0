"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns what it keeps.  Its
result is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.llm.packing import pack_documents
from framewise.llm.perplexity import keep_fluent
from framewise.llm.quality import keep_good
from framewise.llm.shingle_join import keep_one_each
from framewise.session import read_table, run_dir


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the learned classifier rejects."""
    return keep_good(docs)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that break the word rules or lie outside their language's perplexity band."""
    return keep_fluent(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
