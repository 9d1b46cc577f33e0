"""Decontamination by hand-made leaks; classifiers by held-out accuracy on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from portflow.llm import queries
from portflow.llm.decontamination import ItemIndex, benchmark_hits, similarity, words_of
from portflow.llm.language_id import codewords, identify_languages, train_languages
from portflow.llm.quality import QualityModel, chain_marginals, score_quality, train_quality
from portflow.llm.toxicity import fit_ordinal, score_severity, train_severity


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def _words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def test_documents_shorter_than_the_item():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
    index = ItemIndex([(1, " ".join(words)), (2, " ".join(words[:12]))])
    texts = [" ".join(words[a:b]) for a, b in [(0, 39), (1, 34), (0, 32), (0, 40), (0, 4), (0, 0)]]
    got = {(text, item): rest for text, item, *rest in index.search(texts) if item == 1}
    assert got == {(0, 1): [35 / 36, 0, 39], (1, 1): [29 / 36, 0, 33], (3, 1): [1.0, 0, 40]}
    assert [hit[:3] for hit in index.search(texts[:1]) if hit[1] == 1] == [(0, 1, 35 / 36)]  # fewer words than the item in all


def test_items_of_few_words_are_found_word_for_word():
    items = [(1, "alpha beta"), (2, "Beta."), (3, "beta"), (4, "alpha gamma"), (5, "...")]
    texts = ["x beta alpha beta", "alpha", "beta alpha", "gamma alpha, gamma x", "", None]
    assert sorted(ItemIndex(items).search(texts)) == [
        (0, 1, 1.0, 2, 2), (0, 2, 1.0, 1, 1), (0, 3, 1.0, 1, 1), (2, 2, 1.0, 0, 1), (2, 3, 1.0, 0, 1), (3, 4, 1.0, 1, 2),
    ]


def test_benchmark_hits(spark):
    rng = random.Random(1)
    items = [_words(rng, n) for n in (40, 41, 41, 12, 4)]
    changed = [*items[1][:3], "other", *items[1][4:]]  # 4 of 37 shingles: 33 / 41 = 0.805
    broken = [*items[1][:20], "other", *items[1][21:]]  # 5 of 37 shingles: 32 / 42 = 0.762
    docs = [
        _words(rng, 500) + items[0] + _words(rng, 90),
        [w.upper() + "," for w in items[0]],
        _words(rng, 7) + changed,
        _words(rng, 7) + broken,
        items[4] * 3,
        items[0][:20] + _words(rng, 3) + items[0][20:],
        items[3] + items[2],
        _words(rng, 300),
    ]
    texts = [" ".join(words) for words in docs] + [None, ""]
    rows = [(i, " ".join(words)) for i, words in enumerate(items)] + [(5, None), (6, "")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in benchmark_hits(_frame(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 0), (2, 1), (4, 4), (6, 3), (6, 2)}
    assert (got[4, 4]["similarity"], got[4, 4]["start_word"], got[4, 4]["n_words"]) == (1.0, 0, 4)
    assert (got[0, 0]["similarity"], got[0, 0]["start_word"], got[0, 0]["n_words"]) == (1.0, 500, 40)
    assert got[2, 1]["similarity"] == pytest.approx(33 / 41)
    assert benchmark_hits(_frame(spark, texts), benchmark.limit(0)).count() == 0
    assert benchmark_hits(_frame(spark, []), benchmark).count() == 0


def test_search_equals_brute_force():
    rng = random.Random(2)
    vocabulary = ["a", "b", "c", "d"]  # few words: many repeated and shared shingles
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(8, 14)))) for i in range(25)]
    index = ItemIndex(items)
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=30) + rng.choice(items)[1].split() + rng.choices(vocabulary, k=10)
        texts.append(" ".join(words))
    got = {(text, item): value for text, item, value, _, _ in index.search(texts)}
    want = {}
    for number, text in enumerate(texts):
        words = words_of(text)
        for item_id, item in items:
            own = words_of(item)
            n = len(own)
            shingle = lambda w: np.array([hash(tuple(w[i : i + 5])) for i in range(n - 4)])
            best = max(similarity(shingle(words[i : i + n]), shingle(own)) for i in range(len(words) - n + 1))
            if best >= 0.8:
                want[number, item_id] = best
    assert got == pytest.approx(want)


def test_codewords_differ():
    for languages in (2, 4, 6, 30):
        code = codewords(languages)
        distance = (code.shape[1] - code @ code.T) / 2
        assert code.shape[0] == languages and (distance + 99 * np.eye(languages)).min() >= max(1, code.shape[1] // 4)


def test_languages(spark):
    rng = random.Random(3)
    letters = {"xa": "abcde ", "xb": "defgh", "xc": "ghijkü", "xd": "klmno"}
    rows = [(i, lang, " ".join(_words(rng, 30, letters[lang]))) for i in range(200) for lang in [sorted(letters)[i % 4]]]
    docs = spark.createDataFrame([*rows, (900, None, "abc"), (901, "xe", None)], "doc_id long, lang string, text string")
    model = train_languages(docs.filter("doc_id % 4 < 4 and doc_id < 120 or doc_id >= 900"))
    assert model.languages == sorted(letters)
    odd = spark.createDataFrame([(1000, None, None), (1001, None, ""), (1002, None, "12 !?"), (1004, None, "½ ² ①"), (1003, None, "kmno " * 20_000)], docs.schema)
    got = {r["doc_id"]: r for r in identify_languages(docs.union(odd), model).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, lang, _ in rows if i >= 120]) > 0.97
    assert [got[i]["lang_pred"] for i in (901, 1000, 1001, 1002, 1004, 1003)] == ["und"] * 5 + ["xd"]
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[1000]["ambiguous"]
    nothing = train_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    count, switch = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(8, 2))
    got, pairs = chain_marginals(scores, count, switch)
    start, want, want_pairs = 0, np.zeros((8, 2)), np.zeros((2, 2))
    for n in count:
        paths = [[p >> k & 1 for k in range(n)] for p in range(2**n)]
        weight = np.exp([sum(scores[start + k, y] for k, y in enumerate(p)) + sum(switch[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for k, y in enumerate(p):
                want[start + k, y] += w
            for a, b in zip(p, p[1:]):
                want_pairs[a, b] += w
        start += n
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs)


def test_quality(spark):
    rng = random.Random(5)

    def page(good):
        line = lambda: " ".join(_words(rng, rng.randint(3, 15))).capitalize() + "."
        return "\n".join(line() if good else line().upper().replace(" ", "!! ") for _ in range(rng.randint(1, 9)))

    good = [i % 3 > 0 for i in range(300)]
    docs = _frame(spark, [page(g) for g in good] + [None, "", "\n\n", "word " * 50_000])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:200])] + [(250, None), (301, 1)], "doc_id long, label int")
    model = train_quality(docs, labels)
    got = {r["doc_id"]: r for r in score_quality(docs, model).collect()}
    assert len(got) == 304 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    assert np.mean([got[i]["predicted"] == good[i] for i in range(200, 300)]) > 0.97
    told_apart = 0
    for first in (True, False) * 50:
        parts = page(first), page(not first)
        _, lines, _ = model.scores(["\n".join(parts)])
        split = parts[0].count("\n") + 1
        told_apart += (lines[:split].mean() >= 0.5) == first and (lines[split:].mean() >= 0.5) != first
    assert told_apart >= 90
    even = score_quality(docs, train_quality(docs, labels.limit(0)))
    assert {round(r["score"], 6) for r in even.collect()} == {0.5}
    assert score_quality(docs.limit(0), QualityModel(np.zeros(23), np.zeros((2, 2)))).count() == 0


def test_ordinal_fit_orders_grades():
    rng = np.random.default_rng(6)
    amount = rng.uniform(0, 4, 600)
    grades = np.searchsorted([1, 2, 3], amount)
    weights, thresholds = fit_ordinal([{0: a} for a in amount], grades, 1)
    assert weights[0] > 0 and (np.diff(thresholds) > 0).all()
    assert np.mean(np.searchsorted(thresholds, weights[0] * amount) == grades) > 0.95


def test_toxicity(spark):
    rng = random.Random(7)
    # Invented insults: two words, and a word beginning with many endings.
    insult = lambda: rng.choice(["zork", "quarg", "vlimp" + _words(rng, 1)[0]])
    toxic = [i % 5 == 0 for i in range(600)]
    texts = [_words(rng, 60) + [insult() for _ in range(rng.randint(2, 6) if bad else 0)] for bad in toxic]
    for words in texts:
        rng.shuffle(words)
    docs = _frame(spark, [" ".join(words) for words in texts] + [None, "", "Zork! " * 50_000])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic[:400])] + [(401, None)], "doc_id long, label int")
    clashing = docs.withColumn("toxic", F.lit("mine")).withColumn("markers", F.lit(1))
    scored = score_severity(clashing, train_severity(docs, labels))
    assert sorted(scored.columns) == sorted(["doc_id", "text", "markers", "severity", "toxic"])
    got = {r["doc_id"]: r for r in scored.collect()}
    assert np.mean([got[i]["toxic"] == toxic[i] for i in range(400, 600)]) > 0.97
    assert [got[i]["toxic"] for i in (600, 601, 602)] == [False, False, True]
    assert got[602]["severity"] > 1.5 > 0.2 > got[600]["severity"]
    clean = score_severity(docs, train_severity(docs, labels.filter("label = 0")))
    assert clean.filter("toxic").count() == 0


def test_held_out_documents_are_scored_right(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", F.crc32(F.col("doc_id").cast("string")).alias("crc"))
    languages = queries.document_languages(spark, tables).join(docs, "doc_id").collect()
    assert len(languages) == docs.count() and all(r["held_out"] == (r["crc"] % 4 == 2) for r in languages)
    assert np.mean([r["lang_pred"] == r["lang"] for r in languages if r["held_out"] and r["lang"]]) > 0.95
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = queries.document_quality(spark, tables).join(docs, "doc_id").join(labels, "doc_id", "left").collect()
    assert len(scored) == docs.count() and all(r["held_out"] == (r["crc"] % 3 == 1) for r in scored)
    assert np.mean([r["predicted"] == r["quality"] for r in scored if r["held_out"] and r["quality"] is not None]) > 0.95
