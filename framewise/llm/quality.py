"""Quality classifier learned from overlapping heuristics, without labels.

Several simple labellers vote good, bad or nothing on each document.
Expectation-maximisation over the vote patterns estimates how accurate each
labeller is and how likely each pattern means a good document.  These
probabilities then train a linear scorer over hashed letter and word features,
which judges every document by its whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.workers import prepare_workers

GOOD, NOTHING, BAD = 1, 0, -1
#: The labellers are set so that at most this share of good documents gets a vote for bad.
FALSE_ALARMS = 0.002
#: Documents that the scorer is trained on, at most (those with the smallest hash).
TRAINING_DOCUMENTS = 5_000
BUCKETS = 1 << 16
#: Letters and words added to a text's length, so that a short text stays near the average verdict.
PRIOR_LETTERS, PRIOR_WORDS = 200, 40
#: Documents with a lower probability of being good are rejected.
THRESHOLD = 0.4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def votes(text: str) -> tuple[int, ...]:
    """What each labeller says about a text: signs, capitals, repeated words, bare tokens, endings, word length."""
    words = _WORD.findall(text)
    count, letters = len(words), sum(map(str.isalpha, text))
    if count < 5 or not letters:
        return (NOTHING,) * 6
    signs = sum(text.count(c) for c in "#*$%&|<>{}=_~^\\")
    capitals = sum(map(str.isupper, text)) / letters
    same = sum(a == b for a, b in zip(words, words[1:])) / count
    bare = sum(not any(map(str.isalnum, w)) for w in words) / count
    ends = sum(w[-1] in ".?!" for w in words) / count
    length = letters / count
    return (
        BAD if signs > 0.1 * count else GOOD if signs < 0.01 * count else NOTHING,
        BAD if capitals > 0.4 else GOOD if capitals < 0.15 else NOTHING,
        BAD if same > 0.2 else GOOD if same < 0.03 else NOTHING,
        BAD if bare > 0.1 else GOOD if bare < 0.01 else NOTHING,
        BAD if ends > 0.5 else GOOD if 0.02 < ends < 0.3 else NOTHING,
        BAD if not 2 <= length <= 15 else NOTHING,
    )


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and each labeller's chance of voting good, for bad and for good documents."""

    prior: float
    accuracy: np.ndarray  # class (bad, good) x labeller

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of a good document for each row of votes; a labeller that says nothing has no say."""
        for_good = (patterns == GOOD) @ np.log(self.accuracy[1] / self.accuracy[0])
        against = (patterns == BAD) @ np.log((1 - self.accuracy[1]) / (1 - self.accuracy[0]))
        return 1 / (1 + np.exp(-np.clip(np.log(self.prior / (1 - self.prior)) + for_good + against, -500, 500)))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns; it starts by trusting any vote for bad.

    Without labels, the classes need an anchor: good documents seldom get a vote
    for bad (FALSE_ALARMS), and a bad one gets at least one on average.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        yes, no = weights @ (patterns == GOOD), weights @ (patterns == BAD)
        accuracy = (yes + 0.98) / (yes + no + 1)
        accuracy[1] = np.maximum(accuracy[1], 1 - FALSE_ALARMS)
        accuracy[0] -= max(0.0, 1 - (1 - accuracy[0]).sum()) / accuracy.shape[1]
        model = LabelModel(float(np.clip(weights[1].sum() / max(counts.sum(), 1), 0.01, 0.99)), accuracy)
        good = model.posterior(patterns)
    return model


_KIND = np.array([
    0 if chr(c).isspace() else 1 if chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit()
    else 1 if chr(c).isalpha() else 4 + c % 97 for c in range(0x3000)], dtype=np.uint32)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a text: windows of 1 to 5 kinds of letters, and repeated neighbouring words."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    kinds = np.where(points < len(_KIND), _KIND[np.minimum(points, len(_KIND) - 1)], 1).astype(np.uint32)
    found, code = [], np.zeros(len(kinds), dtype=np.uint32)
    for n in range(min(5, len(kinds))):
        code = code[: len(kinds) - n] * np.uint32(2654435761) + kinds[n:] + np.uint32(n)
        found.append((code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS - 2))
    words = _WORD.findall(text)
    same = sum(a == b for a, b in zip(words, words[1:]))
    counts = np.bincount(np.concatenate(found), minlength=BUCKETS) if found else np.zeros(BUCKETS, np.int64)
    at = np.flatnonzero(counts)
    shares = np.sqrt(counts[at] / (len(kinds) + PRIOR_LETTERS))
    return np.append(at, [BUCKETS - 2, BUCKETS - 1]), np.append(shares, [(same / (len(words) + PRIOR_WORDS)) ** 0.5, 1.0])


def fit_scorer(row: np.ndarray, column: np.ndarray, value: np.ndarray, targets: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of a logistic regression towards target probabilities, from features as (row, column, value)."""
    weights, speed = np.zeros(BUCKETS), np.zeros(BUCKETS)
    if not len(targets):
        return weights
    good = targets > 0.5
    balance = np.where(good, 1.0, np.clip(good.sum() / max((~good).sum(), 1), 1.0, 10.0))
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.bincount(row, value * weights[column], len(targets))))
        slope = np.bincount(column, value * (balance * (guess - targets))[row], BUCKETS) / balance.sum()
        speed = 0.9 * speed - slope - 1e-6 * weights
        weights = weights + speed
    return weights


def hash_bound(count: int) -> int:
    """The 64-bit hash up to which twice as many of ``count`` documents are expected as the training takes."""
    return min(2**64, 2**65 * TRAINING_DOCUMENTS // max(count, 1)) - 2**63 - 1


def training_sample(texts: DataFrame, count: int) -> DataFrame:
    """The texts with the smallest hash among ``count``, as many as the training takes; a repeated text counts once."""
    order, bound = F.xxhash64("text"), hash_bound(count)
    near = texts.select(order.alias("hash")).where(F.col("hash") <= bound).distinct().toPandas()["hash"].to_numpy()
    if len(near) > TRAINING_DOCUMENTS:
        bound = int(np.partition(near, TRAINING_DOCUMENTS - 1)[TRAINING_DOCUMENTS - 1])
    return texts.select("text").where(order <= bound).distinct()


def fit_quality(documents: DataFrame) -> np.ndarray:
    """Scorer weights for a corpus: votes on every document, then training on a bounded sample."""
    prepare_workers(documents.sparkSession)

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(votes(t)))

    @F.pandas_udf("votes array<int>, at array<int>, share array<float>")
    def examine(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(list(votes(t)), *features(t)) for t in texts], columns=["votes", "at", "share"])

    texts = documents.where("text is not null")
    groups = texts.select(vote("text").alias("votes")).groupBy("votes").count().collect()  # at most 3**6 rows
    if not groups:
        return np.zeros(BUCKETS)
    counts = np.array([g["count"] for g in groups], dtype=float)
    labels = fit_labellers(np.array([g["votes"] for g in groups]), counts)
    sample = training_sample(texts, int(counts.sum())).select(examine("text").alias("e")).select("e.*").toPandas()
    if not len(sample):
        return np.zeros(BUCKETS)
    targets = labels.posterior(np.stack(sample["votes"]))
    row = np.repeat(np.arange(len(sample)), sample["at"].map(len))
    return fit_scorer(row, np.concatenate(sample["at"]), np.concatenate(sample["share"]), targets)


def probability_good(text: Column, weights: np.ndarray) -> Column:
    """The scorer's probability that a whole text is good; 0 for a null text or one without a word."""
    spark = SparkSession.active()
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))  # one weight per bucket

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text is None or not _WORD.search(text):
                out.append(0.0)
                continue
            at, share = features(text)
            out.append(1 / (1 + float(np.exp(-np.clip(share @ shared.value[at], -50, 50)))))
        return pd.Series(out, dtype=float)

    return score(text)


def quality_scores(documents: DataFrame) -> DataFrame:
    """One row per document: the probability that it is good, and whether it is kept."""
    score = probability_good(F.col("text"), fit_quality(documents))
    return documents.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= THRESHOLD)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with their own columns."""
    score = probability_good(F.col("text"), fit_quality(documents))
    return documents.where(score >= THRESHOLD)
