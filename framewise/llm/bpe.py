"""Byte-pair encoding and decoding as streaming transducers.

Encoding never needs a whole word in memory.  Merges are applied in rank order,
so text that has not been seen yet can only change tokens within a fixed
distance of the end of what has been seen.  ``sufficient_lookahead`` computes
that distance from the merge list; the transducer emits every token that ends
before it and keeps the rest.  Decoding feeds token bytes to an incremental
UTF-8 state machine, which holds at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from framewise.llm.workers import prepare_workers

#: Symbols gathered before the transducer applies merges to what it holds.
WINDOW = 512
#: Characters of a word that is remembered, and new words that make their merges at once.
SHORT, TOGETHER = 64, 50_000
#: Pieces of text remembered with their ids per Python worker (about 100 MB).
REMEMBERED = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Ids of the byte symbols, the merges' ranks by id pair, what each makes, special tokens, tokens' bytes."""

    symbols: dict[str, int]
    merges: dict[tuple[int, int], int]
    made: list[int]
    specials: dict[str, int]
    token_bytes: dict[int, bytes]
    lookahead: int


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many symbols before the end of a text its continuation can still change.

    Two continuations first differ after the last common symbol.  A merge (u, v)
    carries the difference left by len(u), when v starts at the place that an
    earlier merge (u', v') had reached; v then starts with u'.  The longest such
    chain of merges, in rank order, bounds the distance.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        far = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(far, reach.get(left, 0))
    return max(reach.values(), default=0)


def parse_vocabulary(definition: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer definition (JSON text)."""
    spec = json.loads(definition)
    vocab = spec["model"]["vocab"]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    of_char = {c: b for b, c in byte_symbols().items()}
    specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    token_bytes = {i: bytes(of_char[c] for c in t) for t, i in vocab.items() if t not in specials}
    return Vocabulary(
        symbols={c: vocab[c] for c in of_char},
        merges={(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)},
        made=[vocab[a + b] for a, b in pairs],
        specials=specials,
        token_bytes=token_bytes | {i: t.encode() for t, i in specials.items()},
        lookahead=sufficient_lookahead(pairs),
    )


def apply_merges(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge pairs of neighbours, lowest rank first and leftmost first, until none is left."""
    rank_of, made, never = vocabulary.merges.get, vocabulary.made, len(vocabulary.made)
    ids = list(ids)
    ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
    while ranks and (rank := min(ranks)) < never:
        at = ranks.index(rank)
        ids[at: at + 2] = [made[rank]]
        del ranks[at]
        if at:
            ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
        if at < len(ranks):
            ranks[at] = rank_of((ids[at], ids[at + 1]), never)
    return ids


class TogetherMerger:
    """Applies the merges to many short pieces at once: in each round every piece makes its own next merge."""

    def __init__(self, vocabulary: Vocabulary):
        pairs = np.array(list(vocabulary.merges), dtype=np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self._never = len(keys)
        self._rank = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._rank], np.iinfo(np.int64).max)
        self._rank = np.append(self._rank, self._never)
        self._made = np.array([*vocabulary.made, 0], dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._rank[at], self._never)

    def merge(self, ids: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbol ids, given with the number of their piece (ascending); returns tokens in the same form."""
        ids, done = ids.astype(np.int64), []
        ranks = np.full(len(ids), self._never)  # of each symbol with the next one
        same = np.flatnonzero(piece[1:] == piece[:-1])
        ranks[same] = self._ranks(ids[same], ids[same + 1])
        while len(ids):
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            place = np.arange(len(ids))
            best = np.minimum.reduceat(ranks << 32 | place, starts)  # lowest rank first, leftmost first
            going = best >> 32 < self._never
            if not going.all():
                stays = np.repeat(going, np.diff(np.append(starts, len(ids))))
                done.append((ids[~stays], piece[~stays]))
                best = (np.cumsum(stays) - 1)[best[going] & 0xFFFFFFFF]
                ids, piece, ranks = ids[stays], piece[stays], ranks[stays]
            else:
                best &= 0xFFFFFFFF
            if not len(ids):
                break
            ids[best] = self._made[ranks[best]]
            kept = np.ones(len(ids), dtype=bool)
            kept[best + 1] = False
            best = (np.cumsum(kept) - 1)[best]
            ids, piece, ranks = ids[kept], piece[kept], ranks[kept]
            for left in (best[best > 0] - 1, best):  # only the merged symbol has new neighbours
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (piece[left] == piece[right]) & (left < right)
                ranks[left] = np.where(joined, self._ranks(ids[left], ids[right]), self._never)
        tokens, piece = (np.concatenate([d[n] for d in done]) if done else np.zeros(0, np.int64) for n in (0, 1))
        order = np.argsort(piece, kind="stable")
        return tokens[order], piece[order]


class PieceTransducer:
    """Turns the symbols of one piece of text, given in parts, into token ids.

    Holds at most WINDOW + lookahead symbols, however long the piece is.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._held: list[int] = []

    def push(self, symbols: str) -> list[int]:
        """Take more symbols; return the tokens that no continuation can change."""
        ids = self._vocabulary.symbols
        ready: list[int] = []
        for at in range(0, len(symbols), WINDOW):
            self._held += [ids[c] for c in symbols[at: at + WINDOW]]
            stable = len(self._held) - self._vocabulary.lookahead
            if stable < WINDOW // 2:
                continue
            end = done = 0
            tokens = apply_merges(self._held, self._vocabulary)
            for n, token in enumerate(tokens):
                end += len(self._vocabulary.token_bytes[token])
                if end > stable:
                    break
                done, keep = end, n + 1
            if done:
                ready += tokens[:keep]
                self._held = self._held[done:]
        return ready

    def finish(self) -> list[int]:
        """The tokens of what is still held; the piece is over."""
        tokens, self._held = apply_merges(self._held, self._vocabulary), []
        return tokens


class Encoder:
    """Encodes text to ids; frequent pieces are remembered up to a fixed number.

    ``encode_words`` may replace the transducer for words met for the first time.
    ``prepare`` finishes the new words of many texts together: a piece that is shorter than
    the transducer's window is held until it ends, so all of them can make their merges at once.
    """

    def __init__(self, vocabulary: Vocabulary, encode_words: Callable[[str], list[int]] | None = None):
        self._encode_words = encode_words or self._transduce
        self._vocabulary = vocabulary
        self._cut = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._known: dict[str, bytes] = {}
        self._merger: TogetherMerger | None = None
        names = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        parts = []
        for n, segment in enumerate(self._specials.split(text) if self._specials else [text]):
            if n % 2:
                parts.append(np.array([self._vocabulary.specials[segment]], np.int32).tobytes())
                continue
            words, known = _words(segment), self._known
            try:
                parts.extend([known[w] for w in words])
            except KeyError:
                parts.extend([known.get(w) or self._learn(w) for w in words])
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def prepare(self, texts: Iterable[str]) -> None:
        """Learn the words that occur in these texts, all at once."""
        words = {w for t in texts for s in (self._specials.split(t)[::2] if self._specials else [t]) for w in _words(s)}
        new = [w for w in words if len(w) <= SHORT and w not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = [w for w in words if len(w) <= SHORT]
        if self._merger is None:
            self._merger = TogetherMerger(self._vocabulary)
            self._id_of_byte = np.array([self._vocabulary.symbols[c] for _, c in sorted(byte_symbols().items())])
            self._byte_of = {ord(c): b for b, c in byte_symbols().items()}
        for at in range(0, len(new), TOGETHER):
            some = new[at: at + TOGETHER]
            cut = [*map(self._pieces, some)]
            pieces = [s for word in cut for s in word]
            ids, piece = self._merger.merge(
                self._id_of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)],
                np.repeat(np.arange(len(pieces)), [*map(len, pieces)]))
            ends = np.searchsorted(piece, np.cumsum([0, *map(len, cut)])).tolist()
            ids = ids.astype(np.int32)
            self._known.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, ends, ends[1:]))

    def _pieces(self, word: str) -> list[bytes]:
        letters = word.rstrip(".,;:!?")
        # Letters, with a space before them or not, are one piece, and so are signs behind them.
        if letters.isalpha() or letters[:1] == " " and letters[1:].isalpha():
            return [letters.encode(), word[len(letters):].encode()] if len(letters) < len(word) else [word.encode()]
        return [s.translate(self._byte_of).encode("latin-1") for s, _ in self._cut.pre_tokenize_str(word)]

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[list[int]]:
        """Ids of one text that arrives in chunks, in memory that does not depend on its length.

        Special tokens' strings are taken as ordinary text here.
        """
        held, run = "", PieceTransducer(self._vocabulary)
        for chunk in chunks:
            held += chunk
            pieces = self._cut.pre_tokenize_str(held)
            start = 0
            for symbols, (_, end) in pieces:
                if end > len(held) - 3:  # more text may still change where this piece ends
                    break
                yield run.push(symbols) + run.finish()
                start = end
            held = held[start:]
            if len(held) > WINDOW:  # a very long piece: pass on all but its last characters
                yield run.push("".join(s for s, _ in self._cut.pre_tokenize_str(held[:-3])))
                held = held[-3:]
        for symbols, _ in self._cut.pre_tokenize_str(held):
            yield run.push(symbols) + run.finish()

    def _transduce(self, words: str) -> list[int]:
        ids: list[int] = []
        piece = PieceTransducer(self._vocabulary)
        for symbols, _ in self._cut.pre_tokenize_str(words):
            ids += piece.push(symbols) + piece.finish()
        return ids

    def _learn(self, words: str) -> bytes:
        out = np.array(self._encode_words(words), np.int32).tobytes()
        if len(words) <= SHORT:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[words] = out
        return out


def _words(segment: str) -> list[str]:
    """Cut a text before each space that belongs to the word behind it; runs of white space are kept together."""
    if _SPACES.search(segment):
        return _join_spaces(segment.split(" "))
    if "\0" in segment:
        return [w if n == 0 else " " + w for n, w in enumerate(segment.split(" "))]
    return segment.replace(" ", "\0 ").split("\0")


#: A space with no word behind it.
_SPACES = re.compile(r" (?:\s|\Z)")


def _join_spaces(words: list[str]) -> list[str]:
    """Put the spaces back that ``split`` took, cutting only before a space with a word behind it."""
    out = [words[0]]
    for word in words[1:]:
        if word and not word[0].isspace():
            out.append(" " + word)
        else:
            out[-1] += " " + word
    return out


class Decoder:
    """Turns ids into text step by step; holds at most one unfinished character."""

    def __init__(self, vocabulary: Vocabulary):
        known = vocabulary.token_bytes
        self._length = np.full(max(known, default=-1) + 1, -1)  # numpy refuses to repeat an unknown id's -1 times
        self._length[[*known]] = [*map(len, known.values())]
        self._start = np.zeros_like(self._length)
        self._start[[*known]] = np.cumsum([0, *map(len, known.values())])[:-1]
        self._bytes = np.frombuffer(b"".join(known.values()), dtype=np.uint8)
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: Sequence[int] | np.ndarray) -> str:
        """Text that the ids complete."""
        ids = np.asarray(ids, dtype=np.uint32)
        length = self._length[ids]
        # Each byte's place in the table: where its token starts there, plus how far it is into the token.
        shift = self._start[ids] - np.cumsum(length) + length
        at = np.repeat(shift, length)
        at += np.arange(len(at))
        return self._state.decode(self._bytes[at].tobytes())

    def finish(self) -> str:
        """What an unfinished last character becomes; the decoder can then be used anew."""
        text = self._state.decode(b"", True)
        self._state.reset()
        return text


@lru_cache(maxsize=2)
def coders(definition: str) -> tuple[Encoder, Decoder]:
    """The encoder and decoder of a tokenizer definition, built once per Python worker."""
    vocabulary = parse_vocabulary(definition)
    return Encoder(vocabulary), Decoder(vocabulary)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer definition at ``path``, by default the 50k byte-level one in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


def id_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrow list array of 32-bit ids."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def encode(text: Column, tokenizer: str | None = None) -> Column:
    """Token ids (array<int>) of whole texts; a null text has none.

    Equal to encoding with the tokenizer's own library without adding special
    tokens; strings of special tokens inside a text become their ids.
    """
    spark = SparkSession.active()
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))  # one vocabulary file

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoder, _ = coders(shared.value)
        given = [t or "" for t in texts.to_pylist()]
        encoder.prepare(given)
        return id_lists([encoder.encode(t) for t in given])

    return ids_of.asNondeterministic()(text)  # else a plan that uses the ids twice encodes twice


def decode(ids: Column, tokenizer: str | None = None) -> Column:
    """Text of token ids; bytes that form no character become U+FFFD, null ids an empty text."""
    spark = SparkSession.active()
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        _, decoder = coders(shared.value)
        out = []
        for one in lists:
            ids = one.values.to_numpy() if one.is_valid else []
            parts = [decoder.push(ids[at: at + 65536]) for at in range(0, len(ids), 65536)]
            out.append("".join(parts) + decoder.finish())
        return pa.array(out, pa.string())

    return text_of(ids)


def token_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per document: token count, SHA-256 of its ids (decimal, comma-separated) and of the decoded text."""
    coded = documents.select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))
    coded = coded.select("doc_id", "ids", decode(F.col("ids"), tokenizer).alias("decoded"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
