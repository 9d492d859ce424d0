"""Corpus operators against plain Python on small tables made up here, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framewise.llm import (
    bpe, chat, html_text, language, packing, perplexity, quality, shingle_join, topk, url_trust,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, key long"
SYLLABLES = {"en": "the and ing ou th er on at".split(), "fr": "le que ai eau ion é è de".split()}


def prose(rng, words=120, lang="en"):
    """Made-up prose of syllables."""
    found = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return ". ".join(" ".join(found[n: n + 9]).capitalize() for n in range(0, words, 9)) + "."


@pytest.fixture(scope="module")
def texts():
    """Prose with copies and near copies, and odd rows: null, empty, blank, one word, very long, control strings."""
    rng = random.Random(5)
    out = [prose(rng, lang=rng.choice(["en", "fr"])) for _ in range(60)]
    out += [out[0]] * 8 + [out[1].replace(out[1].split()[40], "changed", 1), out[1] + " one more"]
    out += [None, "", "  \n\t ", "word", "Two words", "x" * 9000, "aé " * 6000, "a<|endoftext|> b", "　日本\x1c ok !"]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(n, t, "fr" if t and "eau" in t else "en", None, None, "clash", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_the_library(documents, nothing):
    known, found = library(), bpe.token_digests(documents).collect()
    text = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    assert len(found) == documents.count() and bpe.token_digests(nothing).count() == 0
    for r in found:
        ids = known.encode(text[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("step", [1, 7, 400])
def test_streamed_tokens_equal_whole_ones(texts, step):
    encoder, decoder = bpe.coders(bpe.tokenizer_definition())
    for text in (t for t in texts if t and "<|" not in t):
        ids = [i for part in encoder.encode_stream(text[n: n + step] for n in range(0, len(text), step)) for i in part]
        assert ids == encoder.encode(text).tolist()
        assert "".join(decoder.push([i]) for i in ids) + decoder.finish() == text


def test_any_ids_decode_as_in_the_library_and_faster_than_one_by_one():
    vocabulary = bpe.parse_vocabulary(bpe.tokenizer_definition())
    decoder, known = bpe.Decoder(vocabulary), library()
    ids = np.random.default_rng(5).choice([*vocabulary.token_bytes], 300_000).astype(np.int32)  # many broken characters
    assert decoder.push(ids) + decoder.finish() == known.decode(ids.tolist(), skip_special_tokens=False)
    assert decoder.push(ids[:0]) + decoder.finish() == ""
    with pytest.raises(LookupError):
        decoder.push([len(vocabulary.token_bytes) + 1000])

    def seconds(work):
        spent = []
        for _ in range(5):
            start = time.process_time()
            work()
            spent.append(time.process_time() - start)
        return min(spent)

    common = np.resize(np.arange(97, 123, dtype=np.int32), 1_000_000)
    lookup = vocabulary.token_bytes.__getitem__
    assert 2 * seconds(lambda: decoder.push(common)) < seconds(lambda: b"".join(map(lookup, common)))


def test_packing_is_gapless_and_tight(documents, nothing):
    rows = packing.pack_documents(documents, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = (rows["offset"] + rows["length"]).groupby(rows["sequence_id"]).shift(1).fillna(0)
    assert (rows["offset"] == ends).all() and (rows["offset"] + rows["length"]).max() <= 256
    known = library()
    lengths = [len(known.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in documents.collect()]
    assert rows["length"].sum() == sum(lengths)
    least = -(-sum(lengths) // 256)
    assert least <= rows["sequence_id"].nunique() <= 1.02 * least + 1
    assert packing.pack_documents(nothing).count() == 0


def test_fullest_choice_against_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        items = sorted({rng.randint(1, 30): rng.randint(1, 2) for _ in range(5)}.items(), reverse=True)
        sums = {0}
        for n, count in items:
            sums = {s + k * n for s in sums for k in range(count + 1)}
        chosen = packing.fullest(items, 40)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= 40)
        assert all(k <= dict(items)[n] for n, k in chosen.items())


def test_near_duplicates_against_brute_force(documents, nothing):
    for width, percent in ((3, 90), (5, 80)):
        sets = {}
        for r in documents.collect():
            words = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
            sets[r["doc_id"]] = {tuple(words[n: n + width]) for n in range(max(len(words) - width + 1, min(len(words), 1)))}
        group = {n: n for n in sets}
        for a in sorted(sets):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {n: low if g == high else g for n, g in group.items()}
        found = shingle_join.near_duplicates(documents, width, percent).collect()
        assert len(found) == documents.count()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
            n: (len(s), group[n]) for n, s in sets.items()}
    kept = shingle_join.keep_one_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(n for n, g in group.items() if n == g)
    assert shingle_join.near_duplicates(nothing).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for size in [*range(1, 60), 200, 1000]:
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
            drop = size * (100 - percent) // 100
            for b in (a[drop:], np.sort(rng.permutation(a)[drop:])):
                for common in (a[:0], a[::2], a[size // 3:], a, b):
                    keys = [shingle_join.signatures(s, percent, common) for s in (a, b)]
                    assert np.intersect1d(*keys).size


def test_ties_within_a_batch_connect_the_same_sets():
    signed, owners = np.array([7, 7, 7, 8, 8, 9]), np.array([1, 2, 3, 2, 1, 4])
    keys, sets = shingle_join.tie_within(signed, owners)
    seen = {k: set(sets[keys == k].tolist()) for k in keys}
    assert seen[7] == {1} and seen[8] == {2} and seen[9] == {4}
    assert sorted(map(sorted, (v for k, v in seen.items() if k > 9 or k < 0))) == [[1, 2], [1, 2], [1, 3]]


def test_word_statistics():
    assert perplexity.word_statistics(None) == perplexity.word_statistics(" \n ") == (0, 0, 0, 0, 0)
    assert perplexity.word_statistics("a b c\na b c\n\n\n# é%") == (8, 9, 2, 1, 6)


def test_perplexity_rejects_noise_and_keeps_prose(spark, nothing):
    rng = random.Random(9)
    rows = [(n, prose(rng, 200), "en", "", 0, "", 0) for n in range(120)]
    noise = " ".join("".join(rng.choices("qxzjkvw7#", k=5)) for _ in range(200))
    rows += [(900, noise, "en", "", 0, "", 0), (901, None, None, None, None, None, None), (902, "short", "en", "", 0, "", 0)]
    kept = {r["doc_id"] for r in perplexity.keep_fluent(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert kept == set(range(120))
    assert perplexity.quality_report(nothing).count() == 0


def test_kneser_ney_is_a_distribution():
    rng = np.random.default_rng(2)
    ngrams, counts = np.unique(perplexity.ngram_codes("".join(rng.choice(list("abcd "), 9000))), return_counts=True)
    chances = perplexity.kneser_ney(ngrams, counts, alphabet=5)
    contexts, at, followers = np.unique(ngrams >> 16, return_inverse=True, return_counts=True)
    assert len(contexts) == 125 and (followers == 5).all()
    assert np.abs(np.bincount(at, chances) - 1).max() < 1e-9


def test_perplexity_tells_shuffled_letters_in_any_script(spark):
    rng = random.Random(12)
    # Made-up Russian prose, and the same with the letters inside words shuffled.
    words = ["".join(rng.choices("пре ста ние ого при ско ова тель".split(), k=rng.randint(1, 3))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(120)]
    texts += [" ".join("".join(rng.sample(w, len(w))) for w in t.split()) for t in texts[:4]]
    rows = [(n, t, "ru", "", 0, "", 0) for n, t in enumerate(texts)]
    kept = {r["doc_id"] for r in perplexity.keep_fluent(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert kept == set(range(120))


def test_quality_classifier_finds_junk_without_labels(spark, nothing):
    rng = random.Random(4)
    good = [prose(rng, rng.randint(3, 150)) for _ in range(150)]
    junk = [" ".join(w + "***" for w in prose(rng).split()) for _ in range(15)] + ["the the the " * 60] * 10 + [prose(rng).upper()] * 5
    rows = [(n, t, "en", "", 0, "", 0) for n, t in enumerate(good + junk)] + [(999, None, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    kept = {r["doc_id"] for r in quality.quality_scores(frame).where("kept").collect()}
    assert set(range(150)) <= kept and len(kept) <= 156 and 999 not in kept
    assert quality.keep_good(frame).columns == frame.columns
    assert quality.quality_scores(nothing).count() == 0


def test_languages_of_held_out_documents(spark, nothing):
    rng = random.Random(8)
    rows = [(n, prose(rng, 60, lang), lang, "", 0, "", 0) for n in range(200) for lang in [rng.choice(["en", "fr"])]]
    rows += [(900, None, "en", "", 0, "", 0), (901, "12 !?", None, "", 0, "", 0)]
    found = {r["doc_id"]: r for r in language.predict_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    held = [r for r in rows[:200] if found[r[0]]["held_out"]]
    assert len(held) > 30 and sum(found[r[0]]["lang_pred"] == r[2] for r in held) >= 0.98 * len(held)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert language.predict_languages(nothing).count() == 0


def test_top_k_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 90)
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 0.15, (300, 12))
    vectors[50:60] = vectors[40]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [float("nan")] * 12), (1040, [None] * 12), (1060, [float("inf")] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.nearest_embeddings(frame, k=7).toPandas()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    assert set(found["query_id"]) == set(range(0, 300, 20))
    for query, best in found.groupby("query_id"):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((np.arange(300), -scores)) if n != query][:7]
        assert best.sort_values("rank")[["vec_id", "score"]].values.tolist() == [[n, scores[n]] for n in order]
    assert topk.nearest_embeddings(frame.limit(0)).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up chat turns with control strings.
    tricky = ["<|end|>", "a <\\|turn|> \\ <|", "</s>[INST] ok [\\/INST]", "<", "", None]
    rows = [(1, n, role, t) for n, t in enumerate(tricky) for role in ["assistant" if n % 2 else "user"]]
    rows += [(2, 0, None, "x"), (2, 0, None, "x"), (None, 0, "user", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.chat_digests(frame).collect()}
    said = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows[:6])
    loss = "".join(t or "" for _, _, role, t in rows[:6] if role == "assistant")
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert got[2]["n_turns"] == 2 and got[None]["n_turns"] == 1 and chat.chat_digests(frame.limit(0)).count() == 0


def test_chat_layouts_are_told_apart(spark):
    # Made-up records in four layouts, as a reader of mixed JSON lines returns them.
    lines = ['{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}]}',
             '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}], "id": 7}',
             '{"prompt": "hi", "response": "ho"}', '{"instruction": "hi", "output": "ho"}', '{"prompt": "hi", "output": "ho"}']
    records = spark.read.json(spark.sparkContext.parallelize(lines, 1))
    turns = [r[0] for r in records.select(chat.to_turns(records)).collect()]
    expected = [("user", "hi"), ("assistant", "ho")]
    assert [t and [tuple(x) for x in t] for t in turns] == [expected] * 4 + [None]


def test_url_rules_and_link_trust(spark):
    link = "<a class=x href='http://{}/p'>x</a>".format
    pages = [(1, "http://A.org/x?q", link("c.net")), (2, "https://b.com/de/1", ""), (3, "http://c.net/", ""),
             (4, "http://d.net/#a", link("B.com") + link("d.net")), (5, None, None), (6, "no scheme", ""), (7, "http://x.example.org/es/", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_trust.filter_pages(frame).collect()}
    assert [(got[n]["host"], got[n]["path"], got[n]["rule"], got[n]["verdict"]) for n in range(1, 8)] == [
        ("a.org", "/x", "org/", "allow"), ("b.com", "/de/1", "com/de/", "block"), ("c.net", "/", None, "allow"),
        ("d.net", "/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("x.example.org", "/es/", "example.org/es/", "block")]
    assert got[3]["trust"] > 0 and got[4]["distrust"] > 0
    assert url_trust.filter_pages(frame.limit(0)).count() == 0


def test_article_text_of_pages(spark):
    # A made-up page with an unclosed paragraph.
    page = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><a href=/>Home</a></nav><article>"
            "<h1>Title of this</h1><p>First &amp;  best,\n so it is said.<p>Second <b>part</b>, with more words in it.</article>"
            "<div class='comments'><p>Nice article, I like it.</p></div><footer>&copy; me</footer></body></html>")
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_pages(frame).collect()}
    assert got == {1: "Title of this\n\nFirst & best, so it is said.\n\nSecond part, with more words in it.", 2: "", 3: ""}


def test_held_out_pages_are_labelled_right():
    model, pages = html_text.default_model(), html_text.labelled_pages(80, seed=99)
    wrong = sum(a != b.label for p in pages for a, b in zip(model.decode(html_text.block_features(p)), p))
    assert wrong <= 0.01 * sum(map(len, pages))


def test_perplexity_rejects_words_with_runs_of_signs(spark):
    rng = random.Random(21)
    texts = [prose(rng, 150) for _ in range(120)]
    # Made-up junk: words of the language, each with a run of one sign.
    texts += [" ".join(w + rng.choice(["***", "&&&", "###", "$$$"]) for w in prose(rng, 60).split()) for _ in range(8)]
    rows = [(n, t, "en", "", 0, "", 0) for n, t in enumerate(texts)]
    kept = {r["doc_id"] for r in perplexity.keep_fluent(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert kept == set(range(120))
    assert perplexity.ngram_codes("the&&& cat").tolist() == perplexity.ngram_codes("the& cat").tolist()


@pytest.mark.parametrize("copied_letters", [perplexity.COPIED_LETTERS, 1000])
def test_copies_do_not_make_gibberish_usual(spark, monkeypatch, copied_letters):
    monkeypatch.setattr(perplexity, "COPIED_LETTERS", copied_letters)
    rng = random.Random(5)
    texts = [prose(rng, 150) for _ in range(300)]
    # Made-up gibberish, repeated until it is a sixth of all documents.
    texts += [" ".join("".join(rng.choices("qxzjkvw", k=5)) for _ in range(150))] * 60
    frame = spark.createDataFrame([(n, t, "en", "", 0, "", 0) for n, t in enumerate(texts)], DOCUMENTS)
    assert {r["doc_id"] for r in perplexity.keep_fluent(frame).collect()} == set(range(300))
    assert perplexity.examine(frame).where("counts").count() == 301


def test_perplexity_rejects_words_between_bars(spark):
    rng = random.Random(22)
    texts = [prose(rng, 150) for _ in range(120)]
    # Made-up junk: words of the language with bars between them.
    texts += [" | ".join(prose(rng, 100).split()) for _ in range(8)]
    frame = spark.createDataFrame([(n, t, "en", "", 0, "", 0) for n, t in enumerate(texts)], DOCUMENTS)
    assert {r["doc_id"] for r in perplexity.keep_fluent(frame).collect()} == set(range(120))
    assert perplexity.ngram_codes("a word | 😀 more").tolist() == perplexity.ngram_codes("a word|😀more").tolist()


def many_languages(count, texts):
    """Made-up texts in made-up languages, each with its own syllables; the last languages have fewer texts."""
    rng, rows = random.Random(33), []
    for n in range(count):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        for _ in range(texts + (n < count // 2)):
            words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(70)]
            rows.append((len(rows), " ".join(words), f"l{n:02}", "", 0, "", 0))
    return rows


def test_every_language_has_its_own_perplexity_band(spark):
    rows = many_languages(20, 4) + [(900, prose(random.Random(1)), None, "", 0, "", 0)]
    examined = perplexity.examine(spark.createDataFrame(rows, DOCUMENTS))
    assert {r["language"] for r in perplexity.language_bands(examined).collect()} == {f"l{n:02}" for n in range(20)} | {""}


def test_every_labelled_language_is_learned(spark, monkeypatch):
    rows = many_languages(40, 8) + [(900, None, "l00", "", 0, "", 0), (901, "12 !?", None, "", 0, "", 0)]
    frame = spark.createDataFrame(rows + rows[:1], DOCUMENTS)
    found = sorted(map(tuple, language.predict_languages(frame).collect()))
    assert len(found) == len(rows) + 1
    assert [r[2] for r in found] == sorted([r[2] for r in rows[:1] + rows[:-2]]) + ["und", "und"]
    monkeypatch.setattr(language, "DICTIONARIES", 64)
    assert sorted(map(tuple, language.predict_languages(frame).collect())) == found


def test_quality_training_sample_at_every_size(spark, monkeypatch):
    for count in (10**4, 10**10, 10**15):
        assert (quality.hash_bound(count) + 1 + 2**63) / 2**64 * count == pytest.approx(min(count, 2 * quality.TRAINING_DOCUMENTS), rel=0.01)
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 40)
    texts = spark.range(1000).select("id", F.col("id").cast("string").alias("text"))
    smallest = texts.select("text").orderBy(F.xxhash64("text")).limit(40)
    repeated = texts.unionByName(texts).unionByName(smallest.crossJoin(spark.range(30)).select("id", "text"))
    for rows in (texts, repeated):  # a text that fills the corpus takes one place in the sample
        sample = quality.training_sample(rows, 1000).collect()
        assert len(sample) == 40 and set(sample) == set(smallest.collect())


@pytest.mark.parametrize("page", [
    "<head><title>T</title><p>Some text.", "<head><title>T</title>Some text.", "<head><meta name=a><b>Some</b> text.",
    "<body><svg><path d=''><p>Some text.</p>", "<svg><g><svg><title>T</title><div>Some text.</div>",
    "<svg><foreignObject><div>Label</div></foreignObject></svg><p>Some text.",
    "<head><noscript><img src=x>T</noscript><style>p {}</style></head><p>Some text.",
])
def test_hidden_elements_end_where_a_browser_ends_them(page):
    assert [b.text for b in html_text.leaf_blocks(page)] == ["Some text."]


def test_distrust_reaches_hosts_far_from_any_rule(spark):
    pages = [(n, f"http://h{n}.net/", f"<a href='http://h{n + 1}.net/'>x</a>") for n in range(20)]
    pages += [(20, "http://h20.net/", "<a href='http://b.com/de/1'>x</a>"), (21, "http://b.com/de/1", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["verdict"] for r in url_trust.filter_pages(frame).collect()} == {"block"}


def test_odd_columns_do_not_disturb_the_filters(spark, texts):
    rows = [(n, t, "en", "clash", {"made": "up"}) for n, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept_key string, more map<string,string>")
    for keep in (perplexity.keep_fluent, quality.keep_good):
        plain = {r["doc_id"] for r in keep(frame.drop("kept_key", "more")).collect()}
        kept = keep(frame)
        assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == plain and plain


def test_signs_that_count_as_numbers_have_no_language(spark, documents):
    signs = spark.createDataFrame([(1000, "½ ² ¾ 12", "en", None, None, "", 1)], DOCUMENTS)
    found = language.predict_languages(documents.unionByName(signs)).where("doc_id = 1000").first()
    assert found["lang_pred"] == language.UNDETERMINED
