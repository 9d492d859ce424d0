"""Prefix trie, hard negatives and toxicity against plain Python, on rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from framewise.llm import hard_negatives, prefix_trie, toxicity

TURNS = "conv_id long, turn long, role string, text string, depth int, a string"


def chats():
    """Made-up chats with shared starts: repeated rows, null turns, roles and texts, copies, one of 40 turns."""
    rng, rows = random.Random(7), []
    for c in range(60):
        says = [("user", rng.choice(["hi", "hello", None])), ("assistant", rng.choice(["yes", "no", ""]))] * 2
        rows += [(c, n, *turn) for n, turn in enumerate(says[: 1 + c % 4])]
    rows += [(60, n, "user", "again") for n in range(40)] + [(61, n, "user", "again") for n in range(23)]
    rows += [(62, 1, None, None), (62, None, "user", "hi"), (62, 1, None, None), (None, 1, "user", "lost")]
    return rows


def test_trie_against_plain_python(spark):
    rows = chats()
    turns = defaultdict(list, {63: []})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members = defaultdict(list)
    for c in sorted(turns):
        for depth in range(len(turns[c]) + 1):
            members[tuple(turns[c][:depth])].append(c)
    want = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in own if len(turns[c]) == len(node))
        want.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n and m for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    given = spark.createDataFrame([(*r, 1, "clash") for r in rows], TURNS).repartition(3)
    everyone = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    found = [tuple(r) for r in prefix_trie.trie_report(given, everyone).collect()]
    assert len(found) == len(want) and set(found) == want


def test_nodes_with_many_children_keep_their_parent(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", 3)
    rows = [(c, 0, "user", f"turn {c // 2}", 1, "") for c in range(20)]
    nodes, _ = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted((r["conv_id"], r["depth"], r["parent_conv_id"]) for r in nodes.collect()) == [
        (0, 0, None), *((c, 1, 0) for c in range(0, 20, 2))]


def test_empty_trie(spark):
    assert prefix_trie.trie_report(spark.createDataFrame([], TURNS)).count() == 0


VECTORS = "vec_id long, label int, vector array<long>, score double"


@pytest.mark.parametrize("width, spread", [(1, 3), (6, 4), (40, 300)])
def test_hard_negatives_against_brute_force(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 9)
    rng = random.Random(width)
    rows = [(n, rng.randrange(3), [rng.randint(-spread, 2 * spread) for _ in range(width)], 0.0) for n in range(300)]
    rows += [(n, 1, rows[0][2], 0.0) for n in range(300, 340)] + [rows[5]]  # ties, and a repeated row
    odd = [(400, None, [1] * width, 0.0), (401, 1, None, 0.0), (None, 1, [1] * width, 0.0)]
    want, kept = [], rows[:-1]
    for anchor, label, vector, _ in kept[::20]:
        scored = sorted((-int(np.dot(vector, v)), n, other) for n, other, v, _ in kept)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [(n, -s) for s, n, other in scored if other != label and -30 * score <= -100 * s <= -90 * score][:10]
            want += [(anchor, positive, k + 1, n, -score, s) for k, (n, s) in enumerate(near)]
    every = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    found = hard_negatives.hard_negatives(every.where("vec_id % 20 = 0"), every)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert found.count() == len(want)  # no column may be lost where only the number of rows is asked for
    assert hard_negatives.hard_negatives(every.where("vec_id < 0"), every).count() == 0


def test_summaries_bound_the_score():
    rng = np.random.default_rng(2)
    one, other = rng.normal(size=(50, 37)), rng.normal(size=(60, 37)) + 0.5
    exact, last = one @ other.T, np.inf
    for segments in hard_negatives.LEVELS:
        (a, b), (c, d) = hard_negatives.summaries(one, segments), hard_negatives.summaries(other, segments)
        assert (np.abs(exact - a @ c.T) <= b @ d.T + 1e-9).all()
        assert (b @ d.T).sum() < last  # shorter segments bound more tightly
        last = (b @ d.T).sum()


def slow_kernel(one: str, other: str) -> float:
    """All common subsequences of three letters, one by one."""
    def parts(word):
        found = defaultdict(float)
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, len(word)):
                    found[word[i] + word[j] + word[k]] += toxicity.DECAY ** (k - i + 1)
        return found

    left, right = parts("^" + one), parts("^" + other)
    return sum(v * right[k] for k, v in left.items() if k in right)


def test_kernel_against_every_subsequence():
    words = ["dolt", "doltish", "adult", "bananas", "tod", "x" * 12, "dodoltlt"]
    found = toxicity.pieces(pa.array(words))
    codes = found.codes(np.arange(len(words)))
    for n, word in enumerate(words):
        assert np.allclose(toxicity.kernel(codes, codes[n: n + 1]), [slow_kernel(w, word) for w in words])


def test_words_are_read_through_disguises():
    texts = ["you d*o*l*t", "D o L t", "d0lt!", "dólt", None, "", "a " * 3000 + "dolt", "x" * 60 + "dolt"]
    found = toxicity.pieces(pa.array(texts))
    spelled = defaultdict(list)
    for row, text in zip(found.codes(np.arange(len(found.start))), found.text):
        spelled[int(text)].append("".join(chr(96 + c) for c in row if 0 < c < 27))
    assert [spelled[n][-1:] for n in range(4)] == [["dolt"]] * 4 and not spelled[4] and not spelled[5]
    assert spelled[6][-1].endswith("dolt") and spelled[7][-1].endswith("dolt")


DOCUMENTS = "doc_id long, text string, score string, near int"


def test_toxicity_on_held_out_documents(spark):
    """Made-up insults: half of the documents hold some of two words, in the held-out ones also disguised."""
    rng = random.Random(11)
    plain = ["".join(rng.choices(["ta", "ri", "no", "sel", "mu", "per"], k=rng.randint(1, 4))) for _ in range(400)]
    rows, labels = [], []
    for n in range(600):
        words, toxic = rng.choices(plain, k=rng.randint(30, 200)), n % 2
        for _ in range(toxic * (3 + len(words) // 40)):
            words.insert(rng.randrange(len(words)), rng.choice(["vexdolt", "grubwit", "vex.dolt", "g r u b w i t"]))
        rows.append((n, " ".join(words) + ".", "clash", 1))
        labels.append((n, None if n % 50 == 0 else toxic))
    rows += [(600, None, "", 1), (601, "", "", 1), (None, "no id", "", 1), rows[3]]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labelled = spark.createDataFrame(labels + [(None, 1)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(documents, labelled).toPandas()
    assert len(found) == len(rows) and found["score"].between(0, 1).all()
    assert (found["predicted"] == (found["score"] >= 0.7)).all()
    held = found[found["held_out"] & (found["doc_id"] < 600)]
    assert len(held) > 150 and (held["predicted"] == held["doc_id"] % 2).mean() > 0.97
    assert (found[found["doc_id"].isin([600, 601])]["predicted"] == 0).all()
    assert toxicity.toxicity_scores(documents.limit(0), labelled).count() == 0
    unlabelled = toxicity.toxicity_scores(documents, labelled.limit(0))
    assert unlabelled.where("score > 0").count() == 0 and unlabelled.count() == len(rows)
