"""Periodic runs against a brute-force search.  All texts are made up."""

import random

import numpy as np

from tonecraft.llm import periodic_runs


def brute_force(words):
    """All runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)  # the smallest period
            start = max(end - period + 1, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def sample_words(rng):
    words = []
    while len(words) < rng.randrange(1, 120):
        part = [rng.choice("abcdé") for _ in range(rng.randrange(1, 9))]
        words += (part * rng.randrange(1, 8))[:rng.randrange(1, 60)]
    return words


def longest_lyndon_word(word):
    return next(n for n in range(len(word), 0, -1) if all(word[:n] < word[i:n] for i in range(1, n)))


def test_groups_hold_the_longest_lyndon_words():
    rng = random.Random(2)
    for _ in range(400):
        text = [rng.randrange(0, 4) for _ in range(rng.randrange(0, 30))]
        length, group = periodic_runs.lyndon_groups(np.array(text, np.int64))
        words = {}
        for i, symbol in enumerate(text):
            if symbol:
                end = text.index(0, i) if 0 in text[i:] else len(text)
                assert length[i] == longest_lyndon_word(text[i:end]), (text, i)
                words.setdefault(group[i], set()).add(tuple(text[i:i + length[i]]))
        assert all(len(w) == 1 for w in words.values()) and len(set(map(tuple, words.values()))) == len(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [sample_words(rng) for _ in range(600)]
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n", "\t \r\n"]).join(w), i) for i, w in enumerate(texts)],
                                 "doc_id long, text string, runs long").repartition(4)
    for row in periodic_runs.find_runs(docs).collect():
        words = texts[row.doc_id]
        runs = brute_force(words)
        assert [tuple(r) for r in row.runs] == runs, words
        assert row.n_words == len(words) and row.collapsed == collapse(words, runs)


def test_odd_texts(spark):
    texts = {0: None, 1: "", 2: " \n ", 3: "a b a b", 4: "x " * 300_000, 5: "a b c d e f g " * 40_000 + "end", 6: "one two"}
    docs = spark.createDataFrame([*texts.items(), (None, "y y y y y y"), (6, "one two")], "doc_id long, text string")
    rows = sorted(periodic_runs.find_runs(docs).collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    assert [[tuple(x) for x in r.runs] for r in rows] == [
        [(0, 6, 1)], [], [], [], [], [(0, 300_000, 1)], [(0, 280_000, 7)], [], []]
    assert [r.collapsed for r in rows] == ["y", "", "", "", "a b a b", "x", "a b c d e f g end", "one two", "one two"]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_the_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, "no runs here")], "doc_id long, text string")
    first, second = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 6, 8, 2, 4000)
    assert second.n_runs == 0 and second.start is None and second.exponent_milli is None
    assert second.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
