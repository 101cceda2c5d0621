"""Word vectors: exact sums and means, words used alike, and new words among old ones."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonecraft.operators import contexts, products


def test_weighted_sums_over_blocks_equal_a_plain_product(spark, monkeypatch):
    monkeypatch.setattr(products, "BLOCK_WORDS", 7)
    monkeypatch.setattr(products, "TILE", 5)
    rng = np.random.default_rng(1)
    words = {f"w{i}": rng.normal(size=4) for i in range(30)}
    entries = [(int(r), f"w{w}", int(n)) for r, w, n in zip(rng.integers(0, 20, 200), rng.integers(0, 40, 200), rng.integers(1, 5, 200), strict=True)]
    entries.append((99, "nowhere", 2))
    table = spark.createDataFrame([(w, v.tolist()) for w, v in words.items()], "word string, vector array<float>")
    got = {r["row"]: r for r in products.weighted_sums(spark.createDataFrame(entries, "row long, word string, n long"), table, 3).collect()}
    for row in {e[0] for e in entries}:
        own = [(w, n) for r, w, n in entries if r == row]
        assert got[row].known == sum(n for w, n in own if w in words)
        assert got[row].unknown == sum(n for w, n in own if w not in words)
        want = sum((n * np.float32(words[w]) for w, n in own if w in words), np.zeros(4))
        assert np.allclose(got[row].total or 0, want, atol=1e-5)


def cosines(a, b):
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    return unit(np.array(a)) @ unit(np.array(b)).T


def test_neighbour_sums_equal_a_plain_count_in_slices_and_parts(spark, monkeypatch):
    for name, value in (("LEAST_WORDS", 40), ("HELD_VALUES", 24), ("STRETCH", 50), ("ADDED_ROWS", 9)):
        monkeypatch.setattr(contexts, name, value)
    rng = np.random.default_rng(2)
    texts = [[f"w{w}" for w in rng.integers(0, 15, size)] for size in rng.integers(0, 30, 20)]
    table = {f"w{i}": rng.normal(size=5).astype(np.float32) for i in range(12)}
    docs = spark.createDataFrame([*enumerate(texts)], "review_id long, words array<string>")
    given = spark.createDataFrame([(w, v.tolist()) for w, v in table.items()], "word string, vector array<float>").withColumn(
        "code", contexts.word_code(F.col("word")))
    sums = contexts.neighbour_sums(contexts.coded_texts(docs, "review_id"), given.select("code", "vector"), 3, sum(map(len, texts)), 5)
    got = {r.word: r.total for r in given.join(sums, "code").collect()}
    want = {w: np.zeros(5) for w in table}
    for words in texts:
        for i, word in enumerate(words):
            for near in words[max(0, i - 3):i] + words[i + 1:i + 4]:
                if word in table and near in table:
                    want[word] += table[near]
    assert set(got) == set(table)
    assert all(np.allclose(got[w], want[w], atol=1e-4) for w in table)
