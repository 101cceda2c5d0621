import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tonecraft.operators import evaluation as E
from tonecraft.operators import sentiment as C
from tonecraft.operators import terms
from tonecraft.operators.spelling import correct_words, near_distance


def docs_of(spark, texts, scores=None):
    rows = [(i, texts[i], None if scores is None else scores[i]) for i in range(len(texts))]
    return spark.createDataFrame(rows, "review_id long, text string, score int")


def test_tfidf_worked_example(spark):
    docs = docs_of(spark, ["good good bad", "good plot", "plot"])
    lexicon = spark.createDataFrame([("bad",), ("good",), ("great",)], "term string")
    model = terms.fit_tfidf(docs, lexicon, [])
    m = {r.term: (r.term_idx, r.df) for r in model.collect()}
    assert m == {"bad": (0, 1), "good": (1, 2), "great": (2, 0)}
    w = {(r.review_id, r.term): round(r.weight, 6) for r in terms.transform_tfidf(docs, model, []).collect()}
    assert w == {(0, "good"): 0.789807, (0, "bad"): 0.613356, (1, "good"): 1.0}


def test_extract_terms_bigrams_after_stop_words(spark):
    docs = docs_of(spark, ["The film don't work, the FILM", None])
    got = {(r.term, r.tf) for r in terms.extract_terms(docs, ["the"]).collect()}
    assert got == {("film", 2), ("don", 1), ("work", 1), ("film don", 1), ("don work", 1),
                   ("work film", 1)}


def test_class_term_means_count_absent_reviews(spark):
    docs = docs_of(spark, ["good", "plot", "good good"], [5, 5, 1])
    lexicon = spark.createDataFrame([("good",)], "term string")
    model = terms.fit_tfidf(docs, lexicon, [])
    weights = terms.transform_tfidf(docs, model, [], keep=("score",))
    got = {(r.score, r.term): r.mean_weight for r in terms.class_term_means(weights, docs).collect()}
    assert got == {(5, "good"): 0.5, (1, "good"): 1.0}


def term_scores(spark):
    rows = [("good", "opinion", 2.0, 0.7, None), ("bad", "opinion", -2.5, -0.7, None),
            ("very", "booster", None, None, 1.3), ("slightly", "dampener", None, None, 0.5),
            ("not", "negator", None, None, None)]
    return spark.createDataFrame(rows, "term string, role string, valence double, polarity double, "
                                       "intensity double")


def test_valence_worked_examples(spark):
    texts = ["good", "not good", "very good", "good!", "plot", None, "GOOD movie"]
    got = {r.review_id: round(r.score, 4) for r in
           C.valence_scores(docs_of(spark, texts), term_scores(spark)).collect()}
    assert got[0] == 0.4588 and got[1] == -0.3570 and got[2] == 0.5095 and got[3] == 0.5093
    assert got[4] == 0.0 and got[5] == 0.0
    x = 2.0 + 0.733
    assert got[6] == round(x / math.sqrt(x * x + 15), 4)


def test_valence_but_rule(spark):
    got = C.valence_scores(docs_of(spark, ["bad but good"]), term_scores(spark)).first().score
    x = -2.5 * 0.5 + 2.0 * 1.5
    assert round(got, 9) == round(x / math.sqrt(x * x + 15), 9)


def test_polarity_rules(spark):
    texts = ["good", "very good", "not good", "not very good", "good bad", "plot"]
    got = {r.review_id: round(r.score, 6) for r in
           C.polarity_scores(docs_of(spark, texts), term_scores(spark)).collect()}
    assert got == {0: 0.7, 1: 0.91, 2: -0.35, 3: -0.455, 4: 0.0, 5: 0.0}


def test_ensemble_example(spark):
    df = spark.createDataFrame([(1, 0.9, 0.5, 0.0)], "id long, m double, p double, v double")
    r = df.select(C.ensemble(F.col("m"), F.col("p"), F.col("v")).alias("s")).first()
    assert round(r.s, 9) == 0.4


def test_linear_model_without_terms_is_minus_half(spark):
    docs = docs_of(spark, ["good", "plot"])
    weights = spark.createDataFrame([(0, "good", 1.0)], "review_id long, term string, weight double")
    coefs = C.lexicon_prior_model(term_scores(spark))
    got = {r.review_id: round(r.score, 6) for r in C.apply_linear_model(weights, coefs, docs).collect()}
    assert got == {0: round(1 / (1 + math.exp(-1.0)), 6), 1: -0.5}


def test_binary_metrics_example(spark):
    rows = [(1, 1.0)] * 3 + [(-1, 1.0)] + [(-1, -1.0)] * 2 + [(1, -1.0)] * 2 + [(1, 0.0)]
    scored = spark.createDataFrame(rows, "y int, score double")
    m = E.binary_metrics(E.confusion_counts(scored)).first()
    got = [m.num_samples] + [round(v, 6) for v in m[1:]]
    assert got == [9, 0.625, 0.375, 0.75, 0.6, 0.6, 0.333333, 0.75, 0.25]
    cells = {(r.predicted, r.actual): (r.n, r.share) for r in E.confusion_matrix(E.confusion_counts(scored)).collect()}
    assert cells[("pos", "pos")] == (3, 0.375) and cells[("neg", "pos")] == (2, 0.25)


def test_metrics_on_empty_input(spark):
    scored = spark.createDataFrame([], "y int, score double")
    m = E.binary_metrics(E.confusion_counts(scored)).first()
    assert m.num_samples == 0 and m.accuracy == 0.0 and m.fpr_legacy == 0.0
    assert [r.n for r in E.confusion_matrix(E.confusion_counts(scored)).collect()] == [0, 0, 0, 0]


def edit_distance(a, b):
    """Edits that turn a into b, a swap of neighbours counted as 1, by the usual table."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_near_distance_equals_the_full_table(spark):
    strings = ["".join(p) for n in range(5) for p in itertools.product("abc", repeat=n)]
    longer = ["".join(p) for p in itertools.product("ab", repeat=6)] + ["form", "from", "r\u00e9sum\u00e9", "r\u00e9sm\u00fa\u00e9"]
    pairs = [*itertools.product(strings, strings), *itertools.product(longer, longer)]
    table = spark.createDataFrame(pd.DataFrame(pairs, columns=["a", "b"]))
    found = table.select("a", "b", near_distance(F.col("a"), F.col("b")).alias("d")).collect()
    assert len(found) == len(pairs)
    for r in found:
        right = edit_distance(r.a, r.b)
        assert r.d == (right if right <= 2 else None), (r.a, r.b)


def test_correct_words(spark):
    dictionary = spark.createDataFrame([("good", 10), ("food", 50), ("goad", 60), ("movie", 5)],
                                       "word string, freq long")
    words = spark.createDataFrame([("Good",), ("gooood",), ("moive",), ("xyzzy",), ("goid",)], "token string")
    got = {r.token: r.correction for r in correct_words(words, dictionary).collect()}
    assert got == {"Good": "good", "gooood": "good", "moive": "movie", "xyzzy": "xyzzy", "goid": "goad"}


def brute_force_analogy(vectors, query, toward, away, k=10):
    def unit(v):
        v = np.asarray(v, dtype=np.float64)
        n = np.linalg.norm(v)
        return v / n if n > 0 else v * 0
    h = lambda x, y: (1 + unit(x) @ unit(y)) / 2
    scores = []
    for w, v in vectors.items():
        if w in (query, toward, away):
            continue
        scores.append((-round(h(v, vectors[query]) * h(v, vectors[toward]) /
                               (h(v, vectors[away]) + 1e-6), 9), w))
    return [w for _, w in sorted(scores)[:k]]
