"""Repeated passages planted in made-up texts."""

import random

import numpy as np

from tonecraft.llm import passages


def test_gear_hash_equals_its_definition():
    data = np.random.default_rng(1).integers(0, 256, 500, np.uint8)
    h, want = 0, []
    for byte in data.tolist():
        h = (2 * h + int(passages._GEAR[byte])) % (1 << 32)
        want.append(h)
    assert passages.gear_hash(data).tolist() == want


def made_up(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuéß") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_planted_passages_are_found_and_cut_once(spark):
    rng = random.Random(2)
    passage = made_up(rng, 60)
    docs = {i: made_up(rng, rng.randrange(1, 300)) for i in range(200)}
    for i in range(200, 240):
        docs[i] = made_up(rng, rng.randrange(0, 80)) + " " + passage + " " + made_up(rng, rng.randrange(0, 80))
    docs |= {300: None, 301: "", 302: "x", 303: docs[7], 304: "long " * 9000}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in passages.find_repeats(table).collect()}
    assert set(rows) == set(docs)
    assert {i for i, r in rows.items() if r.repeated} == {*range(200, 240), 304} | ({7, 303} if len(docs[7]) > 130 else set())
    assert sum(not rows[i].later for i in range(200, 240)) == 1
    for i in range(200, 240):
        for span in rows[i].repeated:
            assert docs[i][span.start:span.end] in f" {passage} "
    cut = table.join(passages.find_repeats(table), "doc_id").select(
        "doc_id", passages.cut_passages(passages.F.col("text"), passages.F.col("later")).alias("text")).collect()
    for r in cut:
        left, at = "", 0
        for span in rows[r.doc_id].later:
            left, at = left + (docs[r.doc_id] or "")[at:span.start], span.end
        assert r.text == left + (docs[r.doc_id] or "")[at:]


def test_empty_table(spark):
    assert passages.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
