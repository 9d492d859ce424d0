"""Jobs over a folder of text tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.llm import bpe, html_text, language, packing, perplexity, quality, shingle_join, topk, toxicity, url_trust
from framewise.session import read_table


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to tokens and decode it again; report counts and digests."""
    return bpe.token_digests(read_table(spark, folder, "documents"))


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def run_filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by rules and by the links between hosts."""
    return url_trust.filter_pages(read_table(spark, folder, "pages"))


def run_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the perplexity verdict of every document."""
    return perplexity.quality_report(read_table(spark, folder, "documents"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the classifier learned from heuristics."""
    return quality.quality_scores(read_table(spark, folder, "documents"))


def run_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 20 nearest embeddings by inner product for one in twenty of them."""
    return topk.nearest_embeddings(read_table(spark, folder, "embeddings"))


def run_predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    return language.predict_languages(read_table(spark, folder, "documents"))


def run_extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(read_table(spark, folder, "pages"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=90)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
