"""Near duplicates against a comparison of all pairs.  All texts are made up."""

import random
import re

import pytest

from tonecraft.llm import near_dedup
from tonecraft.llm.components import components


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(docs):
    """Each row's class (smallest doc_id connected with it) and number of similar rows."""
    sets = [grams(t) for _, t in docs]
    similar = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    links = [[j for j in range(len(docs)) if j != i and similar(sets[i], sets[j])] for i in range(len(docs))]
    classes = {}
    for i in range(len(docs)):
        if i not in classes:
            found, edge = {i}, [i]
            while edge:
                edge = [j for k in edge for j in links[k] if j not in found]
                found |= set(edge)
            for j in found:
                classes[j] = min(docs[k][0] for k in found)
    return sorted((docs[i][0], classes[i], len(links[i])) for i in range(len(docs)))


def sample_rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)]
    docs = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 120, 400]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            docs.append((len(docs), " ".join(own)))
    return [*docs, (9000, None), (9001, ""), (9002, "?!"), (9003, "W1 w2"), (9004, "w1, w2"), (9004, "w1, w2"),
            (9005, docs[3][1].upper())]


@pytest.mark.parametrize("texts", [1536, 3])
def test_classes_and_links_equal_all_pairs(spark, monkeypatch, texts):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", texts)
    docs = sample_rows()
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = near_dedup.find_near_duplicates(table).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == all_pairs(docs)


def test_chains_are_compared_by_band(spark, monkeypatch):
    """A long chain of texts, each half like the next, with some close copies, in blocks of two texts."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 2)
    monkeypatch.setattr(near_dedup, "choose_bands", lambda: (20, 2))
    rng = random.Random(5)
    words = [f"w{i}" for i in range(6000)]
    docs = [(i, " ".join(words[i * 30:i * 30 + 120])) for i in range(120)]
    for i in range(120, 132):
        own = words[:120]
        own[rng.randrange(120)] = f"v{i}"
        docs.append((i, " ".join(own)))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    dealt, deal = [], near_dedup._deal
    monkeypatch.setattr(near_dedup, "_deal", lambda members: dealt.append(deal(members)) or dealt[0])
    found = near_dedup.find_near_duplicates(table).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == all_pairs(docs)
    assert dealt[0].filter("at is not null").count()


def test_one_row_of_each_class_stays(spark):
    docs = [(i, t, "x", 1) for i, t in sample_rows()] + [(None, "lone words here", None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, class_id string, grams int")
    kept = near_dedup.keep_one_of_each(table)
    assert kept.schema == table.schema
    classes = {c for _, c, _ in all_pairs([(i, t) for i, t, _, _ in docs[:-1]])}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(classes)
    assert near_dedup.keep_one_of_each(table.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_dedup.choose_bands()
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995 and bands * rows <= near_dedup.MOST_HASHES


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(300, 200), (300, 201), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 300: 200}
