"""Toxicity from a subsequence string kernel, which knows an insult by letters that follow each other at a distance.

The kernel compares a word with a landmark by all their common subsequences of
three letters, each worth less the more letters lie between.  Landmarks are
words that set toxic sentences apart; the Nystroem method turns a word's likeness
to them into features, and a linear support vector machine tells toxic words from
clean ones.  How many of a text's words are toxic, and what share, gives its score.

Letters are a to z, with or without accents, and digits that look like one.  Other
characters inside a word are passed over, and letters standing alone are read as one
word, so ``id*iot``, ``1diot`` and ``i d i o t`` are all ``idiot``.  An inserted letter
only opens a gap.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.workers import prepare_workers
from framewise.session import cut_lineage

#: Labelled documents that a model is trained on, at most, of each label (those with the smallest hash).
TRAINING_DOCUMENTS = 3_000
#: Words count as toxic that prefer toxic sentences with at least this log-likelihood ratio (one in a million by chance).
SURE = 24.0
#: Toxic and clean words that the machine is trained on, at most (the surest, and those most like a landmark).
TOXIC_WORDS, CLEAN_WORDS = 1_000, 20_000
#: Landmarks at most; two are never more alike than this.
LANDMARKS, ALIKE = 64, 0.7
#: Letters in a subsequence, and what each letter of its span leaves of its worth.
ORDER, DECAY = 3, 0.7
#: Stands before a word's first letter, so that beginnings count.
BEGIN = 27
#: Letters of a word seen at once; a longer word is seen in pieces that overlap by half.
SPAN = 24
#: A word is toxic if it lies this far on the machine's toxic side (training words lie at 1).
MARGIN = 0.5
#: Documents that score at least this much are called toxic.
THRESHOLD = 0.7

_LETTERS = np.zeros(256, dtype=np.uint8)  # 1 to 26; other bytes are passed over
for _upper in (65, 97):
    _LETTERS[_upper: _upper + 26] = np.arange(1, 27)
for _digit, _letter in zip(b"013457", b"oieast"):  # digits read as the letters that they look like
    _LETTERS[_digit] = _letter - 96
_SPACE = np.zeros(256, dtype=np.int64)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 1


def kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The gap-weighted subsequence kernel of each word with the other in its row, or with a single other one."""
    length = int((words > 0).sum(axis=1).max(initial=0))
    width = int((others > 0).sum(axis=1).max(initial=0))
    if length < ORDER or width < ORDER:
        return np.zeros(len(words))
    columns, others = words.T, others.T[:width]
    decay = np.tril(DECAY ** np.subtract.outer(np.arange(width), np.arange(width)).clip(0))
    # ending[i][j]: common subsequences of i letters within the first j letters, decayed up to their ends.
    ending = np.zeros((ORDER, width + 1, len(words)))
    ending[0] = 1
    total = np.zeros(len(words))
    for at in range(length):
        same = (others == columns[at]) & (columns[at] > 0)
        total += DECAY**2 * (same * ending[ORDER - 1][:-1]).sum(axis=0)
        for i in range(ORDER - 1, 0, -1):
            ending[i][1:] = DECAY * ending[i][1:] + DECAY**2 * (decay @ (same * ending[i - 1][:-1]))
    return total


@dataclass(frozen=True)
class Pieces:
    """Words of several texts: their letters, where each starts and ends in them, and its text."""

    letters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def sets(self) -> np.ndarray:
        """Each word's letters as a set of bits."""
        if not len(self.start):
            return np.zeros(0, np.uint32)
        bits = np.append(np.uint32(1) << self.letters.astype(np.uint32), np.uint32(0))
        return np.bitwise_or.reduceat(bits, np.stack([self.start, self.end], axis=1).ravel())[::2]

    def codes(self, which: np.ndarray) -> np.ndarray:
        """Letter codes of some words behind the sign for their beginning, one row each, 0 behind the end."""
        at = self.start[which, None] + np.arange(SPAN)
        inside = at < self.end[which, None]
        out = np.full((len(which), SPAN + 1), BEGIN, dtype=np.uint8)
        out[:, 1:] = np.where(inside, self.letters[np.where(inside, at, 0)], 0) if len(self.letters) else 0
        return out


def pieces(texts: pa.Array) -> Pieces:
    """The words of three or more letters in whole texts; null texts have none."""
    plain = (t if t.isascii() else unicodedata.normalize("NFKD", t) for t in (t or "" for t in texts.to_pylist()))
    given = [t.encode() for t in plain]  # accents are characters of their own now
    raw = np.frombuffer(b" ".join(given) + b" ", dtype=np.uint8)
    code = _LETTERS[raw]
    kept = np.flatnonzero(code)
    letters, word = code[kept], np.cumsum(_SPACE[raw])[kept]
    new = np.append(True, word[1:] != word[:-1])[: len(word)]
    start = np.flatnonzero(new)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in given]), kept[start], side="right")
    alone = np.diff(np.append(start, len(letters))) == 1
    first = np.ones(len(start), dtype=bool)
    first[1:] = ~(alone[1:] & alone[:-1] & (text[1:] == text[:-1]))  # letters standing alone make one word
    start, text = start[first], text[first]
    end = np.append(start[1:], len(letters))[: len(start)]
    parts = np.maximum(-(-(end - start) // (SPAN // 2)) - 1, 1)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, end, text = np.repeat(start, parts) + nth * (SPAN // 2), np.repeat(end, parts), np.repeat(text, parts)
    end = np.minimum(end, start + SPAN)
    long = end - start >= ORDER
    return Pieces(letters, start[long], end[long], text[long])


@dataclass(frozen=True)
class Landmarks:
    """Landmark words, their norms and the map that makes Nystroem features of likenesses."""

    codes: np.ndarray
    norms: np.ndarray
    whiten: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        """Landmarks among some words, earlier ones first, each unlike the others."""
        found = pieces(pa.array(words, pa.string()))
        codes = found.codes(np.arange(len(found.start)))
        norms, chosen, alike = np.sqrt(kernel(codes, codes)), [], []
        for n, one in enumerate(codes):
            near = kernel(codes, one[None]) / (norms * norms[n])
            if len(chosen) < LANDMARKS and max(near[chosen], default=0.0) <= ALIKE:
                chosen.append(n)
                alike.append(near)
        values, vectors = np.linalg.eigh(np.array(alike)[:, chosen])
        return cls(codes[chosen], norms[chosen], vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T)

    def likeness(self, found: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How like each landmark the distinct words are, 0 to 1, for words that are like any.

        Also returns these words' places in ``found`` and which distinct word each is.  A word
        that lacks more than one of a landmark's letters (in short landmarks: any) is not like it.
        """
        masks, which = np.unique(found.sets(), return_inverse=True)
        sets = [np.bitwise_or.reduce(np.uint32(1) << c[1:][c[1:] > 0].astype(np.uint32)) for c in self.codes]
        near = np.array([np.bitwise_count(masks & s) >= int(s).bit_count() - (int(s).bit_count() > 4) for s in sets])
        rows = np.flatnonzero(near.any(axis=0)[which])
        codes = found.codes(rows)
        keys = (codes.astype(np.uint64) * np.uint64(31) ** np.arange(SPAN + 1, dtype=np.uint64)).sum(axis=1)
        _, first, again = np.unique(keys, return_index=True, return_inverse=True)
        codes, masks = codes[first], which[rows[first]]
        norms, out = np.sqrt(kernel(codes, codes)), np.zeros((len(codes), len(self.codes)))
        for n, landmark in enumerate(self.codes):
            asked = np.flatnonzero(near[n][masks])
            out[asked, n] = kernel(codes[asked], landmark[None]) / (norms[asked] * self.norms[n])
        return out, rows, again


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: landmarks, the machine's weights (the last is its bias) and the curve's."""

    landmarks: Landmarks
    weights: np.ndarray
    curve: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The logarithms of how many toxic words each text has, and of their share of its words."""
        found = pieces(texts)
        near, rows, again = self.landmarks.likeness(found)
        bad = near @ self.landmarks.whiten @ self.weights[:-1] + self.weights[-1] > MARGIN
        toxic = np.bincount(found.text[rows], bad[again], len(texts))
        words = np.bincount(found.text, minlength=len(texts))
        return np.column_stack([np.log1p(toxic), np.log((toxic + 0.02) / (words + 20)), np.ones(len(texts))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each whole text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.curve, -50, 50)))


def fit_machine(features: np.ndarray, toxic: np.ndarray, rounds: int = 2_000, penalty: float = 1e-3) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss; both labels count alike)."""
    data = np.hstack([features, np.ones((len(features), 1))])
    sign = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    step = 1 / (2 * np.linalg.eigvalsh((data * share[:, None]).T @ data)[-1] + penalty)
    weights = ahead = np.zeros(data.shape[1])
    for n in range(rounds):  # accelerated gradient steps
        miss = np.maximum(0, 1 - sign * (data @ ahead))
        slope = -2 * data.T @ (share * sign * miss) + penalty * np.append(ahead[:-1], 0)
        after = ahead - step * slope
        ahead, weights = after + n / (n + 3) * (after - weights), after
    return weights


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of the logistic curve that turns evidence into probabilities."""
    curve = np.zeros(evidence.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
        bend = (evidence * (guess * (1 - guess))[:, None]).T @ evidence + 0.1 * np.eye(len(curve))
        curve -= np.linalg.solve(bend, evidence.T @ (guess - toxic) + 0.1 * curve)
    return curve


def training_ids(labels: DataFrame) -> DataFrame:
    """doc_id and toxic of the labelled documents to train on: of each label, those with the smallest hash."""
    def some(toxic: int) -> DataFrame:
        own = labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int")).dropna()
        return own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).distinct()

    return some(0).unionByName(some(1))


def word_evidence(labelled: DataFrame) -> DataFrame:
    """word, bad, good: how often words stand in toxic and in clean sentences, and ``excess``, how surely in toxic ones.

    A word counts once behind each other word, so copies of a text add nothing.  ``excess``
    is the log-likelihood ratio against an even spread, 0 for words that prefer clean sentences.
    """
    said = F.explode(F.split("text", r"[.?!]\s+|\n")).alias("sentence")
    plain = F.regexp_replace(F.lower("sentence"), r"[^\p{L}\s]", "")
    words = labelled.select("toxic", said).select("toxic", F.split(plain, r"\s+").alias("words"))
    pairs = words.select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("after"))).alias("pair"))
    once = pairs.select("toxic", "pair.*").where(F.char_length("word").between(ORDER, SPAN)).groupBy("word", "after").agg(
        F.min("toxic").alias("toxic"))
    counts = once.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    toxic, clean = (float(n or 0) for n in counts.agg(F.sum("bad"), F.sum("good")).first())
    share = toxic / max(toxic + clean, 1)
    bad, good, both = F.col("bad"), F.col("good"), F.col("bad") + F.col("good")
    ratio = 2 * sum(F.when(n > 0, n * F.log(n / (both * max(part, 1e-9)))).otherwise(0.0)
                    for n, part in ((bad, share), (good, 1 - share)))
    return counts.withColumn("excess", F.when(bad > both * share, ratio).otherwise(0.0))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from documents (doc_id, text) and labels (doc_id, toxic); None if no word sets toxic ones apart.

    The machine learns to tell words of toxic sentences from clean ones that are like
    them; a curve over the labelled documents then turns toxic words into probabilities.
    """
    prepare_workers(documents.sparkSession)
    chosen = F.broadcast(training_ids(labels))  # at most twice TRAINING_DOCUMENTS ids
    labelled = documents.select("doc_id", "text").join(chosen, "doc_id").where("text is not null")
    evidence = cut_lineage(word_evidence(labelled))
    surest = evidence.where(F.col("excess") >= SURE).orderBy(F.desc("excess"), "word").limit(TOXIC_WORDS)
    worst = [r["word"] for r in surest.collect()]
    if not len(pieces(pa.array(worst, pa.string())).start):
        return None
    landmarks = Landmarks.of(worst)

    def features(words: pa.Array) -> np.ndarray:
        found, out = pieces(words), np.zeros((len(words), len(landmarks.codes)))
        near, rows, again = landmarks.likeness(found)
        np.maximum.at(out, found.text[rows], near[again])
        return out

    likeness = F.arrow_udf(lambda words: pa.array(list(features(words)), pa.list_(pa.float64())), "array<double>")
    clean = evidence.where((F.col("good") > 0) & (F.col("excess") < SURE)).select(likeness("word").alias("near"))
    clean = clean.orderBy(F.array_max("near").desc(), "near").limit(CLEAN_WORDS).toPandas()["near"]
    known = np.vstack([features(pa.array(worst)), *clean])
    weights = fit_machine(known @ landmarks.whiten, np.arange(len(known)) < len(worst))
    plain = ToxicityModel(landmarks, weights, np.zeros(3))

    found = F.arrow_udf(lambda texts: pa.array(list(plain.evidence(texts)), pa.list_(pa.float64())), "array<double>")
    rows = labelled.select("toxic", found("text").alias("evidence")).toPandas()
    return replace(plain, curve=fit_curve(np.stack(rows["evidence"]), rows["toxic"].to_numpy()))


def probability_toxic(text: Column, model: ToxicityModel | None) -> Column:
    """The model's score of a whole text (0 to 1); a null text scores like an empty one, and all 0 without a model."""
    if model is None:
        return F.lit(0.0)
    prepare_workers(SparkSession.active())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every document; those whose id falls in the held-out fold teach the model nothing.

    The fold is ``crc32(doc_id as text) % folds``.  Repeated documents each get a row.
    """
    def fold(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == held_out, F.lit(False))

    model = fit_toxicity(documents, labels.where(~fold("doc_id")))
    scored = documents.select("doc_id", fold("doc_id").alias("held_out"),
                              probability_toxic(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
