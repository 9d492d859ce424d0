"""Quality rules: word statistics and bands of n-gram perplexity.

A Kneser-Ney model over characters scores how usual a text is for its language.
It holds every n-gram of all documents and grows with them, so it stays spread
over the cluster: documents are dealt into parts, each part names the n-grams it
needs, and gets back their probabilities.  Each distinct text counts once, however
many copies there are, so that no text becomes usual by being repeated.  A document is rejected when
its perplexity lies outside its language's band: above it, text that nobody
writes; below it, text that repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.workers import hashable_columns, prepare_workers
from framewise.session import cut_lineage

#: Characters (UTF-16 units) in an n-gram; four of 16 bits each fill one number.
ORDER = 4
ALPHABET = 1 << 16
#: Taken off the count of n-grams seen once, twice, and more often, in favour of shorter ones.  They are fixed,
#: so that a probability does not depend on how n-grams are dealt to tasks.
DISCOUNTS = np.array([0, 0.75, 1.2, 1.5])
#: Characters of text in a part, about.
PART_LETTERS = 8_000_000
#: Copies of a text with more characters than this in all are spread over many parts.
COPIED_LETTERS = 1_000_000
#: A list of so many copied texts is broadcast; a longer one is joined with a shuffle.
BROADCAST_TEXTS = 1_000_000
#: A band reaches this many spreads (about one standard deviation) to either side of the median.  Chance
#: deviations shrink with the square root of a text's length, so spreads are in bits times that root.
SPREADS = 4.0
LEAST_SPREAD = 1.0
#: Texts with fewer n-grams say too little for a verdict by perplexity.
MIN_SCORED = 200
#: Stands for a missing language; such documents use the model of the whole corpus.
ANY_LANGUAGE = ""

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")
_IS_SPACE = np.array([chr(c).isspace() for c in range(ALPHABET)])
_IS_SIGN = np.array([not chr(c).isalnum() for c in range(ALPHABET)]) & ~_IS_SPACE


def ngram_codes(text: str) -> np.ndarray:
    """Every n-gram of characters in a text, packed into one number each.

    White space beside a sign does not count, and a run of the same sign counts as one: both are
    easy to predict and would make a text full of signs look usual.
    """
    points = np.frombuffer(text.encode("utf-16-le"), dtype=np.uint16).astype(np.int64)
    signs = np.concatenate([[False], _IS_SIGN[points], [False]])
    points = points[~(_IS_SPACE[points] & (signs[:-2] | signs[2:]))]
    points = points[np.append(True, (points[1:] != points[:-1]) | ~_IS_SIGN[points[1:]])] if len(points) else points
    count = max(len(points) - ORDER + 1, 0)
    codes = np.zeros(count, dtype=np.int64)
    for n in range(ORDER):
        codes = codes << 16 | points[n: n + count]
    return codes


def kneser_ney(ngrams: np.ndarray, counts: np.ndarray, alphabet: int = ALPHABET) -> np.ndarray:
    """Probability of the last character of each n-gram after the others.

    The n-grams are distinct, and all that share their middle characters are
    present.  The full order uses the counts themselves, the next one the number
    of different characters in front; below that, all characters are as likely.
    """
    def level(contexts: np.ndarray, seen: np.ndarray, below: np.ndarray | float) -> np.ndarray:
        _, own = np.unique(contexts, return_inverse=True)
        off = DISCOUNTS[np.minimum(seen, len(DISCOUNTS) - 1)]
        total = np.bincount(own, seen)
        return (seen - off) / total[own] + (np.bincount(own, off) / total)[own] * below

    shorter, at, fronts = np.unique(ngrams & (1 << 48) - 1, return_inverse=True, return_counts=True)
    return level(ngrams >> 16, counts, level(shorter >> 16, fronts, 1 / alphabet)[at])


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the length of each list."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def in_buckets(codes: list[np.ndarray], buckets: int, uncounted: list[np.ndarray] | None = None,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams ordered by bucket, their counts, the buckets used, and the number of n-grams in each.

    The n-grams of ``uncounted`` are among them, but add nothing to the counts.
    """
    ngrams, counts = np.unique(np.concatenate([*codes, *(uncounted or [])]), return_counts=True)
    if uncounted:
        also, times = np.unique(np.concatenate(uncounted), return_counts=True)
        counts[np.searchsorted(ngrams, also)] -= times
    bucket = ((ngrams >> 16 & 0xFFFFFFFF) * 0x9E3779B1 >> 20 & 0x7FFFFFFF) % buckets
    order = np.argsort(bucket, kind="stable")
    return ngrams[order], counts[order], *np.unique(bucket, return_counts=True)


def ngram_bits(dealt: DataFrame, buckets: int) -> DataFrame:
    """For each part, language and bucket the bits (-log2 of the probability) of its n-grams, as ``in_buckets`` orders them.

    N-grams that share their middle characters meet in one bucket, where all
    that their probabilities depend on is counted.
    """
    def count(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        counted: dict[tuple[str, str], bool] = {}
        for lang, text, counts in zip(*(texts[c].to_pylist() for c in ("language", "text", "counts"))):
            counted[lang, text or ""] = counts or counted.get((lang, text or ""), False)
        found: dict[str, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        for (lang, text), counts in counted.items():
            found.setdefault(lang, ([], []))[not counts].append(ngram_codes(text))
        out = []
        for lang, (codes, uncounted) in found.items():
            ngrams, counts, used, lengths = in_buckets(codes, buckets, uncounted)
            out.append(pa.table({
                "bucket": pa.array(used, pa.int64()), "part": pa.array(np.full(len(used), key[0].as_py()), pa.int64()),
                "language": pa.array([lang] * len(used), pa.string()),
                "ngrams": _lists(ngrams, lengths), "counts": _lists(counts, lengths)}))
        return pa.concat_tables(out)

    def weigh(rows: pa.Table) -> pa.Table:
        ngrams, lengths = _flat(rows["ngrams"])
        counts, languages = _flat(rows["counts"])[0], np.array(rows["language"].to_pylist(), dtype=object)
        of, bits = np.repeat(np.unique(languages, return_inverse=True)[1], lengths), np.zeros(len(ngrams), np.float32)
        for n, lang in enumerate(np.unique(languages)):
            own = of == n
            among = own | (lang == ANY_LANGUAGE)
            distinct, at = np.unique(ngrams[among], return_inverse=True)
            chances = kneser_ney(distinct, np.bincount(at, counts[among]).astype(np.int64))
            bits[own] = -np.log2(chances[at[own[among]]])
        return rows.select(["bucket", "part", "language"]).append_column("bits", _lists(bits, lengths))

    parts = dealt.groupBy("part").applyInArrow(
        count, "bucket long, part long, language string, ngrams array<long>, counts array<long>")
    return parts.groupBy("bucket").applyInArrow(weigh, "bucket long, part long, language string, bits array<float>")


def word_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, letters in words, symbols, repeated lines, and words inside 3-word windows found twice or more."""
    text = text or ""
    words = _WORD.findall(text)
    count = len(words)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif _WORD.search(line):
            seen.add(line)
    inside = 0
    if count > 3:
        first: dict[str, int] = {}
        ids = np.fromiter(map(first.setdefault, words, range(count)), dtype=np.int64, count=count)
        _, pairs = np.unique(ids[:-1] * count + ids[1:], return_inverse=True)
        _, windows, times = np.unique(pairs[:-1] * count + ids[2:], return_inverse=True, return_counts=True)
        again = times[windows] > 1
        covered = np.zeros(count, dtype=bool)
        for n in range(3):
            covered[n: n + len(again)] |= again
        inside = int(covered.sum())
    return count, sum(map(len, words)), len(_SYMBOL.findall(text)), repeated_lines, inside


def deal(documents: DataFrame, parts: int) -> DataFrame:
    """Documents with their language, ``key``, ``part``, and whether their text ``counts`` in the model.

    Copies of a text share a part, where they are counted once.  If they are too many for one
    part, they are dealt by row, and only the row with the smallest key counts.
    """
    rows = documents.select(
        "doc_id", "text", F.coalesce("lang", F.lit(ANY_LANGUAGE)).alias("language"), document_key(documents).alias("key"))
    same = F.xxhash64("language", "text")
    copied = cut_lineage(rows.groupBy(same.alias("same")).agg(
        F.min("key").alias("counted"), F.count("*").alias("copies"), F.sum(F.length("text")).alias("letters")).where(
        f"copies > 1 and letters > {COPIED_LETTERS}").select("same", "counted"))
    copied = F.broadcast(copied) if copied.count() <= BROADCAST_TEXTS else copied
    spread = F.col("counted").isNotNull()
    return rows.withColumn("same", same).join(copied, "same", "left").select(
        "doc_id", "text", "language", "key", F.pmod(F.when(spread, F.col("key")).otherwise(F.col("same")), F.lit(parts)).alias("part"),
        (~spread | (F.col("key") == F.col("counted"))).alias("counts"))


def examine(documents: DataFrame) -> DataFrame:
    """One row per document: its id and ``key``, language, word statistics, ``letters`` scored and ``bits`` for each.

    ``bits`` is the cross-entropy (perplexity is two to this power), null for short texts.
    ``counts`` is true for one row of each distinct text of a language.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_LETTERS)
    buckets = 64 + parts // 8  # few, as each part sends a row to each bucket
    dealt = deal(documents, parts)

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        bits, lengths = _flat(model.sort_by("bucket")["bits"])
        of = np.repeat(np.array(model.sort_by("bucket")["language"].to_pylist(), dtype=object), lengths)
        contents = list(zip(texts["language"].to_pylist(), (text or "" for text in texts["text"].to_pylist())))
        coded, known = {(lang, text): ngram_codes(text) for lang, text in dict.fromkeys(contents)}, {}
        for lang in {lang for lang, _ in coded}:
            ngrams = in_buckets([codes for (own, _), codes in coded.items() if own == lang], buckets)[0]
            order = np.argsort(ngrams)
            known[lang] = ngrams[order], bits[of == lang][order]
        found_for = {}
        for (lang, text), codes in coded.items():
            mean = None
            if len(codes) >= MIN_SCORED:
                keys, values = known[lang]
                mean = float(values[np.searchsorted(keys, codes)].mean(dtype=float))
            found_for[lang, text] = *word_statistics(text), len(codes), mean
        out, fresh = [], set(coded)
        for content, counts in zip(contents, texts["counts"].to_pylist()):
            out.append((*found_for[content], counts and content in fresh))
            if counts:
                fresh.discard(content)
        types = [pa.int64()] * 6 + [pa.float64(), pa.bool_()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "letters", "bits", "counts"]
        found = texts.select(["doc_id", "key", "language"])
        for name, kind, column in zip(names, types, zip(*out)):
            found = found.append_column(name, pa.array(column, kind))
        return found

    model = ngram_bits(dealt, buckets)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(
        score, f"doc_id {kind}, key long, language string, n_words long, word_chars long, n_symbols long, "
               "n_dup_lines long, n_repeat_words long, letters long, bits double, counts boolean")


def document_key(documents: DataFrame) -> Column:
    """A number that only rows with the same content share (maps aside, which have no part in the verdict)."""
    return F.xxhash64(*hashable_columns(documents))


def language_bands(examined: DataFrame) -> DataFrame:
    """Per language: the median of its distinct texts' bits, and the spread ``below`` and ``above`` it."""
    scored = examined.where("counts and bits is not null")
    middle = scored.groupBy("language").agg(F.percentile_approx("bits", 0.5, 10_000).alias("median"))
    apart = scored.join(F.broadcast(middle), "language").withColumn(
        "apart", (F.col("bits") - F.col("median")) * F.sqrt("letters"))
    spread = apart.groupBy("language").agg(
        F.first("median").alias("median"), F.percentile_approx("apart", [0.1587, 0.8413], 10_000).alias("q"))
    return spread.select("language", "median", F.greatest(-F.col("q")[0], F.lit(LEAST_SPREAD)).alias("below"),
                         F.greatest(F.col("q")[1], F.lit(LEAST_SPREAD)).alias("above"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its id and ``key``, its statistics and the verdict ``kept``.

    Base rules come first: at least 50 words, and at most half of them in
    repeated 3-word windows.  Then a text must lie within the perplexity band of
    its language.  Null and empty texts fail the base rules.
    """
    examined = cut_lineage(examine(documents))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    apart = (F.col("bits") - F.col("median")) * F.sqrt("letters")
    usual = F.coalesce(apart.between(-SPREADS * F.col("below"), SPREADS * F.col("above")), F.lit(True))
    judged = examined.join(F.broadcast(language_bands(examined)), "language", "left")  # a row per language
    return judged.withColumn("base_failed", failed).withColumn("kept", usual & ~failed)


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document: its word statistics, whether the base rules failed, and whether it is kept."""
    return judge_quality(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits")


def keep_fluent(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    own = "kept_key" + "_" * max(map(len, documents.columns))  # longer than any of the documents' names
    kept = judge_quality(documents).where("kept").select(F.col("key").alias(own))
    return documents.join(kept, document_key(documents) == F.col(own), "left_semi")
