"""The corpus pipeline from stored documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from framewise.llm.packing import pack_documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "the and ing ou th er on at".split()


def prose(rng, words=150):
    """Made-up prose of syllables."""
    found = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return ". ".join(" ".join(found[n: n + 9]).capitalize() for n in range(0, words, 9)) + "."


def test_clean_documents_arrive_whole_and_once(spark, scratch):
    rng = random.Random(3)
    texts = [prose(rng) for _ in range(150)]
    # Made-up copies of the first text, one with a changed word, then junk and texts without words.
    texts += [texts[0]] * 5 + [texts[0].replace(texts[0].split()[70], "other", 1)]
    texts += [" | ".join(w + "***" for w in prose(rng).split()) for _ in range(6)] + [None, "", " \n "]
    rows = [(n, t, "en", None, len(t or "")) for n, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    documents.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()

    copies = {0, *range(150, 156)}
    kept = {r["doc_id"] for r in packed}
    assert kept - copies == set(range(1, 150)) and len(kept & copies) == 1
    found = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in packed}
    whole = pack_documents(documents.where(documents.doc_id.isin(list(kept)))).collect()
    assert found == {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in whole}


def test_an_empty_table_gives_no_sequences(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
