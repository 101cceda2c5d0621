"""The additive model on made-up data with a known rule, and the text features."""

import math
import re
import string
from itertools import pairwise

import numpy as np
import pytest

from tonecraft.llm import quality


def test_model_learns_single_and_joint_effects():
    x = np.random.default_rng(4).random((6000, 4))
    y = ((x[:, 0] > 0.3) & ((x[:, 1] > 0.5) == (x[:, 2] > 0.5))).astype(float)
    model = quality.AdditiveModel(pairs=2).fit(x[:4000], y[:4000])
    assert np.mean((model.score(x[4000:]) > 0.5) == y[4000:]) > 0.85
    assert (1, 2) in model.pair_tables


def test_features_do_not_depend_on_neighbours():
    texts = ["Ab cd, ab cd ab cd!", "", "é é é", "x", "12 $$\n\n"]
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    together = quality.block_features(data, np.cumsum([0, *map(len, encoded)]))
    for row, text in zip(together, encoded, strict=True):
        alone = quality.block_features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert np.allclose(row, alone[0])
    named = dict(zip(quality.FEATURES, together[0], strict=True))
    assert np.isclose(named["distinct_words"], 2 / 6) and np.isclose(named["upper"], 1 / 12)


def test_scores_without_labels_and_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1.0), (1, None, 2.0), (None, "", 3.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (5, 1)], "doc_id long, quality int")
    features = quality.text_features(docs)
    rows = quality.score_quality(features, quality.fit_quality(features, labels)).collect()
    assert [r.score for r in rows] == [0.5] * 3
    assert quality.text_features(docs.limit(0)).count() == 0


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    right = rows.selectExpr("avg(if(predicted = quality, 1.0, 0.0)) AS share", "count(*) AS n").first()
    assert right.n > 500 and right.share > 0.95


def plain_features(text):
    """The features of one text, counted one by one."""
    data = (text or "").encode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    count = lambda characters: sum(b in characters.encode() for b in data)
    letters, upper = sum(b >= 128 for b in data) + count(string.ascii_letters), count(string.ascii_uppercase)
    shares = [count(c) / max(len(data), 1) for c in (string.digits, "#$%&*+/<=>@[\\]^_`{|}~", ".,;:?'\"()-", "!", " ", "\n")]
    some = max(len(words), 1)
    return [math.log(1 + len(words)), letters / some, upper / max(letters, 1), *shares, len(set(words)) / some,
            sum(a == b for a, b in pairwise(words)) / some,
            len(set(zip(words, words[1:], words[2:], strict=False))) / max(len(words) - 2, 1)]


def test_scores_are_plain_sums_of_table_entries(spark):
    rng = np.random.default_rng(8)
    pieces = ["good", "Text", "text", "!!", "42", "\n", "#", "caf\u00e9", "a,"]
    texts = [None, "", "?", *(" ".join(rng.choice(pieces, rng.integers(1, 60))) for _ in range(300))]
    x = np.array([plain_features(t) for t in texts])
    model = quality.AdditiveModel(cycles=20).fit(x, (x[:, 3] > x[:, 7] / 4).astype(float))
    assert len(model.pair_tables) == model.pairs
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    features = quality.text_features(docs)
    measured = {r.doc_id: list(r)[1:] for r in features.collect()}
    found = {r.doc_id: r.score for r in quality.score_quality(features, model).collect()}
    assert len(found) == len(texts)
    place = lambda edges, value: sum(edge <= value for edge in edges)
    for i, row in enumerate(x):
        assert measured[i] == pytest.approx(list(row), abs=1e-12)
        total = model.start
        for j, value in enumerate(measured[i]):
            total += model.tables[j][place(model.edges[j], value)]
        for (a, b), table in model.pair_tables.items():
            total += table[place(model.pair_edges[a], measured[i][a])][place(model.pair_edges[b], measured[i][b])]
        assert found[i] == pytest.approx(1 / (1 + math.exp(-total)))
