"""Top-k search, toxicity, language and fluency on small made-up tables."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from labflow.llm import fluency, nearest, toxicity
from labflow.llm.fluency import score_fluency
from labflow.llm.language import PieceModel, identify_language, learn_languages, vocabulary_pieces
from labflow.llm.nearest import KdTree, top_k
from labflow.llm.toxicity import learn_examples, remove_toxic, score_toxicity


def test_kd_tree_equals_brute_force_with_ties():
    rng = np.random.default_rng(1)
    points = rng.integers(-9, 9, (3000, 6))
    points[500:1500] = points[0]  # one very common vector
    ids = rng.permutation(3000)
    found = KdTree(ids, points).search(points[:40], ids[:40], 10, [None] * 40)
    for query, own, got in zip(points, ids, found):
        want = sorted((-int(s), int(i)) for s, i in zip(points @ query, ids) if i != own)[:10]
        assert got == [(-s, i) for s, i in want]


def test_top_k_with_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, None), (3, [float("nan"), 1.0]), (4, [1.0, None]),
            (5, [1.0, 2.0]), (6, [1.0, 2.0]), (None, [9.0, 9.0]), (8, [1.0]), (9, []), (10, [1e300, 1.0][:1])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    got = sorted(map(tuple, top_k(table.where("vec_id < 9"), table.where("vec_id = 0"), 2, 1024).collect()))
    assert got == [(0, 1, 5, 5 * 1024 ** 2), (0, 2, 6, 5 * 1024 ** 2)]
    assert top_k(table.limit(0), table, 2).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioklmnrst", k=5)) for _ in range(400)]
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        text = rng.choices(words, k=60) + (["vile", "grubworm"] * 2 if bad else [])
        rows.append((i, " ".join(rng.sample(text, len(text))), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = learn_examples(table.drop("toxic"), table.where("doc_id % 3 <> 1").drop("text"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, index).collect()}
    wrong = [i for i, _, bad in rows if (scores[i] >= 0.7) != bool(bad)]
    assert len(wrong) <= 6, [(i, scores[i]) for i in wrong]  # 1% of the rows
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "vile grubworm " * 9000, 3)],
                                "doc_id long, text string, score int")
    got = sorted(r.score for r in score_toxicity(odd, index).collect())
    assert got[0] == got[1] < 0.1 and got[2] > 0.9
    assert remove_toxic(odd, table.drop("text")).columns == odd.columns
    empty = learn_examples(table.limit(0), table)
    assert score_toxicity(table, empty).where("score >= 0.7").count() == 0


def test_own_label_does_not_decide_removal(spark):
    text = "vile grubworm in a plain sentence"  # made up for the test
    rows = [(i, f"{text} {i % 7}" if i % 4 == 0 else "a plain sentence", int(i % 4 == 0 and i % 3 > 0))
            for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.drop("text")
    index = learn_examples(docs, labels.where(~toxicity._held_out()))
    scores = {r.doc_id: (r.score, r.evidence) for r in score_toxicity(docs, index).collect()}
    texts = {i: t for i, t, _ in rows}
    by_text = {}
    for i, (score, evidence) in scores.items():
        by_text.setdefault(texts[i], set()).add(score)
        assert all(texts[e.example] != texts[i] for e in evidence)
    assert all(len(s) == 1 for s in by_text.values())  # the id plays no part
    level = sorted(s for s, _ in scores.values())[-1]
    kept = {r.doc_id for r in remove_toxic(docs, labels, level).collect()}
    assert kept == {i for i, (s, _) in scores.items() if s < level}


def test_nearest_examples_equal_brute_force():
    rng = random.Random(9)
    idf = toxicity.TellingTerms({b"t%d" % i: 1 + rng.random() * 5 for i in range(40)})
    examples = [(i, i % 290, int(rng.random() < 0.3),
                 {t: rng.randint(1, 4) for t in rng.sample(sorted(idf), rng.randint(0, 6))})
                for i in range(400)]
    index = toxicity.ExampleIndex(idf, examples, 7)
    for _, text, _, terms in examples[::5]:
        query = index.unit(terms) if terms else {}
        cosines = sorted((sum(w * index.unit(e[3]).get(t, 0) for t, w in query.items())
                          for e in examples if e[3] and e[1] != text), reverse=True)
        got = [c for c, _ in index.nearest(terms, text, 7)] if terms else []
        assert np.allclose(got, [c for c in cosines[:7] if c > 0][:len(got)])
        assert len(got) == len([c for c in cosines[:7] if c > 0]) * bool(terms)


def test_calibrated_shares_rise():
    steps, shares = toxicity.rising_shares(np.array([.1, .5, .5, .5, .2, .9, .8]),
                                           np.array([0., 1, 0, 1, 0, 1, 1]))
    assert np.allclose(steps, [.1, .5, .9]) and np.allclose(shares, [0, 2 / 3, 1])
    steps, shares = toxicity.rising_shares(np.zeros(0), np.zeros(0))
    assert list(steps) == list(shares) == [0, 1]


def test_all_segmentations_are_summed():
    pieces = ["a", "ab", "b", "▁", "▁a"]
    rates = np.array([[.3, .2], [.2, .2], [.1, .3], [.2, .1], [.2, .2]])
    model = PieceModel(pieces, ["x", "y"], rates)

    def total(word, column):
        sums = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            sums[end] = sum(sums[s] * rates[pieces.index(word[s:end])][column]
                            for s in range(end) if word[s:end] in pieces)
        return math.log(sums[-1])

    words = ["ab", "abba", "b", "ab" * 70]
    want = [[total("▁" + w, c) for c in (0, 1)] for w in words]
    assert np.allclose(model.log_likelihoods(words), want)


def test_languages(spark):
    texts = {"en": "the house and the water of this town with all that they have",
             "de": "das haus und der fluss durch die stadt mit allem was sie haben"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(texts[lang].split(), k=20)), lang)
            for i, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "x", None)],
                                 "doc_id long, text string, lang string")
    model = learn_languages(docs, vocabulary_pieces())
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[90] == "und"
    odd = docs.limit(3).withColumn("text", F.lit("12 !! \n")).withColumn("score", F.lit(1))
    assert {(r.lang_pred, r.score) for r in identify_language(odd, model).collect()} == {("und", 0.0)}
    assert identify_language(docs.limit(0), model).count() == 0


def test_fluency_equals_plain_backoff(spark):
    texts = ["abab ba", "Ab  ba c", None, "", "zz", "abab ba", "ab ba, c ab ba c d", "c ab BA c!", "?"]
    order, alpha = 3, 0.4
    words = [re.findall(r"\w+", (t or "").lower()) for t in texts]
    marked = [["\x02"] * 4 + w for w in words]
    counts = Counter(tuple(t[i + 1 - k:i + 1]) for t in marked for i in range(2, len(t)) for k in range(4))
    want = []
    for text in marked:
        score = 0.0
        for i in range(4, len(text)):
            grams = [tuple(text[i + 1 - k:i + 1]) for k in range(order, 0, -1)]
            best = next((n for n, g in enumerate(grams) if counts[g] > 1), order)
            score += best * math.log(alpha) + (
                math.log((counts[grams[best]] - 1) / (counts[grams[best][:-1]] - 1))
                if best < order else -math.log(counts[()] - 1))
        want.append(score)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in score_fluency(docs, order=order).collect()}
    assert np.allclose([got[i].log_score for i in range(len(texts))], want)
    assert [got[i].n_scored for i in range(len(texts))] == [len(w) for w in words]
    assert score_fluency(docs.limit(0)).count() == 0


def test_fluency_tells_prose_from_shuffled_words(spark, monkeypatch):
    monkeypatch.setattr(fluency, "_BUCKET", 2000)  # n-grams of many buckets and slots meet
    monkeypatch.setattr(fluency, "_SLOT", 3000)
    rng = random.Random(6)
    follows = {w: rng.sample(range(60), 3) for w in range(60)}
    rows = []
    for i in range(200):
        words = [rng.randrange(60)]
        while len(words) < 40:
            words.append(rng.choice(follows[words[-1]]))
        if i % 10 == 0:
            rng.shuffle(words)
        rows.append((i, " ".join(f"word{w}" for w in words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.mean_score for r in score_fluency(docs).collect()}
    assert max(got[i] for i in got if i % 10 == 0) < min(got[i] for i in got if i % 10)


def test_top_k_with_huge_components_and_several_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_SHARD_ROWS", 40)
    monkeypatch.setattr(nearest, "_QUERY_ROWS", 7)
    rng = np.random.default_rng(8)
    rows = [(i, [int(x) for x in rng.integers(-5, 6, 3 + i % 2)]) for i in range(300)]
    rows += [(300, [10 ** 8] * 3), (301, [-10 ** 8, 0, 0]), (302, [10 ** 300] * 3)]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows],
                                  "vec_id long, embedding array<double>")
    got = {}
    for r in top_k(table, table.where("vec_id % 10 = 0"), 4).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: [max(-2 ** 53, min(2 ** 53, 1024 * x)) for x in v] for i, v in rows}
    for query in range(0, 301, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i)
                        for i, v in whole.items() if i != query and len(v) == len(whole[query]))
        assert got[query] == {n + 1: (i, max(-2 ** 63, min(2 ** 63 - 1, -s)))
                              for n, (s, i) in enumerate(scores[:4])}


def test_languages_without_spaces(spark):
    """Two made-up languages whose lines are single long words."""
    rng = random.Random(5)
    letters = {"aa": "的一是不了在人有我他", "bb": "のにはをたがでてとし"}
    rows = [(i, "".join(rng.choices(letters[lang], k=60)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 40"), vocabulary_pieces())
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    long = "ab" * 3000  # cut into stretches; the sum stays close to that of one piece
    parts = model.log_likelihoods([long[:999], long])
    assert np.isfinite(parts).all() and (parts[1] < parts[0]).all()
