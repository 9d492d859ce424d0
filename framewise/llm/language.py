"""Language identification by compression.

Each language has a zstandard dictionary of raw example text.  A text compresses
best with the dictionary of its own language, so the smallest result names it.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.llm.workers import prepare_workers

#: Example texts learned for each language, at most.
EXAMPLES = 100
#: Dictionaries that one task holds; with more languages, several tasks share the work on a text.
DICTIONARIES = 32
#: Examples of this length are taken first: enough words, and no single text fills a dictionary.
EXAMPLE_CHARS = (200, 4_000)
#: Characters of an example that are learned, at most.
LEARNED_CHARS = 20_000
#: Texts are compressed in blocks, so that the dictionary counts as much at the end of a long text.
BLOCK_BYTES = 4096
#: A verdict is firm if the second-best language needs at least this share of bytes more.
MIN_MARGIN = 0.01
UNDETERMINED = "und"
_SIGNS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case words with single spaces: signs and numbers tell little about a language."""
    return _SIGNS.sub(" ", text.lower())


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionary content per language, from rows with ``text`` and ``lang``.

    Takes a bounded number of examples for every language, chosen by a hash of
    the text.  The most frequent language comes first.  Rows without text or language are skipped.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null and text <> ''")
    common = [r["lang"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    order = Window.partitionBy("lang").orderBy(~F.length("text").between(*EXAMPLE_CHARS), F.xxhash64("text"))
    rows = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= EXAMPLES).select(
        "lang", "n", F.left("text", F.lit(LEARNED_CHARS)).alias("text")).collect()
    texts: dict[str, list[str]] = {lang: [] for lang in common}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        texts[row["lang"]].append(letters_only(row["text"]))
    return {lang: "\n".join(dict.fromkeys(found)).encode() for lang, found in texts.items()}


def verdict(languages: list[str], sizes: np.ndarray) -> tuple[str, float, bool]:
    """Language, certainty from 0 to 1, and whether the margin over the second-best is wide enough."""
    if not len(sizes):
        return UNDETERMINED, 0.0, False
    best = int(np.argmin(sizes))
    behind = np.delete(sizes, best) - sizes[best]
    certainty = 1 / (1 + float(np.exp2(-np.minimum(behind, 1000)).sum()))
    return languages[best], certainty, bool(not len(behind) or behind.min() >= MIN_MARGIN * sizes[best])


class Classifier:
    """Compresses texts with every language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = list(dictionaries)  # equal sizes go to the first, the most frequent
        self._compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            self._compressors.append(zstandard.ZstdCompressor(level=3, dict_data=content, write_content_size=False))

    def sizes(self, text: str | None) -> np.ndarray:
        """Compressed bytes of the whole text, per language; nothing for a text without a letter."""
        if not text or not any(map(str.isalpha, text)):
            return np.zeros(0)
        data = letters_only(text).encode()
        blocks = [data[at: at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self._compressors], dtype=float)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The verdict on a text by all dictionaries."""
        return verdict(self.languages, self.sizes(text))


@lru_cache(maxsize=2)
def _classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> Classifier:
    return Classifier(dict(dictionaries))


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang``, ``score`` and ``firm`` for whole texts.

    Null texts and texts without a letter are ``und`` with score 0.  ``firm`` is
    false where the two best languages are too close to tell apart.
    """
    spark = SparkSession.active()
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tuple(dictionaries.items()))  # at most DICTIONARIES

    @F.pandas_udf("lang string, score double, firm boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        classifier = _classifier(shared.value)
        return pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang", "score", "firm"])

    return predict(text)


def identify_among_many(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The documents' ``key`` and ``found`` as from ``identify``, for any number of languages.

    Each task compresses its texts with some of the dictionaries; only the sizes are brought together.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    languages = list(dictionaries)

    def measured(first: int) -> DataFrame:
        some = spark.sparkContext.broadcast(tuple(dictionaries.items())[first: first + DICTIONARIES])

        @F.pandas_udf("array<double>")
        def sizes(texts: pd.Series) -> pd.Series:
            classifier = _classifier(some.value)
            return pd.Series([classifier.sizes(t) for t in texts], dtype=object)

        return documents.select("key", F.lit(first).alias("first"), sizes("text").alias("sizes"))

    @F.pandas_udf("lang string, score double, firm boolean")
    def decide(sizes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([verdict(languages, s) for s in sizes], columns=["lang", "score", "firm"])

    parts = reduce(DataFrame.unionByName, map(measured, range(0, len(languages), DICTIONARIES)))
    parts = parts.groupBy("key", "first").agg(F.first("sizes").alias("sizes"))  # rows with the same content
    whole = parts.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "sizes"))).alias("parts"))
    return whole.select("key", decide(F.flatten("parts.sizes")).alias("found"))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    Documents whose CRC-32 of the id leaves remainder 1 modulo 3 are held out of learning.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    dictionaries = learn_dictionaries(documents.where(~held_out))
    if len(dictionaries) <= DICTIONARIES:
        found = documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), dictionaries).alias("found"))
    else:
        key = F.xxhash64("doc_id", "text").alias("key")
        found = documents.select("doc_id", held_out.alias("held_out"), key).join(
            identify_among_many(documents.select("text", key), dictionaries), "key")
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.firm").alias("firm"))
