"""Packing documents into training sequences of a fixed number of tokens.

Minimum bin slack: each sequence starts with the longest piece left, and a
subset-sum over the lengths still available finds the pieces that fill it best.
Only lengths matter for that, and there are no more of them than a sequence has
tokens.  So the plan is made from a histogram of lengths, whatever the size of
the corpus, and Spark then gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framewise.llm.bpe import Encoder, parse_vocabulary, tokenizer_definition
from framewise.llm.workers import prepare_workers
from framewise.session import cut_lineage

CAPACITY = 2048
SEPARATOR = 0
#: Pieces of one length that one task numbers, about.
PIECES_PER_BLOCK = 10_000
#: How byte-level BPE splits text into words, and the end of the letters whose class all libraries agree on.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LATIN_END = "\u0250"
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])


@dataclass(frozen=True)
class Slots:
    """Where the pieces of one length go: runs of ranks, each with a first sequence and an offset in it."""

    first_rank: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray


def fullest(available: list[tuple[int, int]], room: int) -> Counter:
    """The lengths, out of (length, count) pairs from long to short, whose sum comes closest to ``room``.

    Bit n of ``sums`` says that some choice adds up to n.  Among equal sums, the
    one with the longest pieces wins, which leaves short ones to fill later gaps.
    """
    sums, limit, steps = 1, (1 << (room + 1)) - 1, []
    for length, count in available:
        if length > room:
            continue
        count, copies = min(count, room // length), 1
        while count and not sums >> room & 1:
            taken = min(copies, count)
            steps.append((length, taken, sums))
            sums |= (sums << length * taken) & limit
            count, copies = count - taken, copies * 2
        if sums >> room & 1:
            break
    left, chosen = sums.bit_length() - 1, Counter()
    for length, taken, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] += taken
            left -= length * taken
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> dict[int, Slots]:
    """Slots for every length, from the number of pieces of each length."""
    left = {n: c for n, c in histogram.items() if c}
    runs: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in left}
    used, sequence = Counter(), 0
    while left:
        lengths = sorted(left.items(), reverse=True)
        longest = lengths[0][0]
        chosen = fullest([(n, c - (n == longest)) for n, c in lengths], capacity - longest)
        chosen[longest] += 1
        repeats = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            runs[n].append((used[n], sequence, k, offset))
            used[n] += k * repeats
            left[n] -= k * repeats
            offset += n * k
            if not left[n]:
                del left[n]
        sequence += repeats
    return {n: Slots(*np.array(r, dtype=np.int64).T) for n, r in runs.items()}


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """An encoder that leaves new words to compiled libraries: the faster one where both split words alike."""
    vocabulary, library = parse_vocabulary(definition), Tokenizer.from_str(definition)
    if vocabulary.made != sorted(vocabulary.made):  # the faster library takes ids for merge ranks
        return Encoder(vocabulary, lambda text: library.encode(text, add_special_tokens=False).ids)
    ranks = {t: i for i, t in vocabulary.token_bytes.items() if i not in vocabulary.specials.values()}
    fast = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode_words(text: str) -> list[int]:
        if text and max(text) < LATIN_END:
            return fast.encode_ordinary(text)
        return library.encode(text, add_special_tokens=False).ids

    return Encoder(vocabulary, encode_words)


def cut_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and CRC-32 of its ids.

    A document's ids end with the separator.  One with more than ``capacity`` ids
    is cut into full pieces, and its first piece takes what is left over.  A null
    text counts as empty, so its only id is the separator.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), SEPARATOR).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) < capacity:
                    bounds = [0, len(ids)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)] if rows
                else [pa.array([], t) for t in PIECES.types], schema=PIECES)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows of one length are interchangeable, so each gets a rank among them, and
    the plan says where that rank goes.  Ranks are counted in hashed blocks, so
    many pieces of one length are numbered by many tasks.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    columns = pieces.columns
    stored = cut_lineage(pieces.select(F.struct(*columns).alias("row"), F.col("length").alias("n")))
    sizes = {r["n"]: r["count"] for r in stored.groupBy("n").count().collect()}  # at most `capacity` rows
    slots = spark.sparkContext.broadcast(plan_sequences(sizes, capacity))
    blocks = 64 + sum(sizes.values()) // PIECES_PER_BLOCK
    dealt = stored.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    ahead = dealt.groupBy("n", "block").agg(F.count("*").alias("rows")).select(
        "n", "block",
        (F.sum("rows").over(Window.partitionBy("n").orderBy("block")) - F.col("rows")).alias("ahead"))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("n", "block").orderBy("row")) - 1)
    ranked = ranked.join(ahead, ["n", "block"]).withColumn("rank", F.col("rank") + F.col("ahead"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        for n, at in length.groupby(length.values).indices.items():
            s, k = slots.value[n], rank.values[at]
            run = np.searchsorted(s.first_rank, k, side="right") - 1
            sequence, nth = np.divmod(k - s.first_rank[run], s.per_sequence[run])
            out[:, at] = s.first_sequence[run] + sequence, s.offset[run] + nth * n
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    placed = ranked.withColumn("place", place("n", "rank"))
    return placed.select(*[F.col("row").getField(c).alias(c) for c in columns], "place.*")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    return place_pieces(cut_documents(documents, tokenizer, capacity), capacity)
