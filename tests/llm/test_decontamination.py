"""Benchmark decontamination against a brute-force search of every window.  All texts are made up."""

import random
import re

from tonecraft.llm import decontamination, text_blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window=10):
    windows = []
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        windows += [(item_id, words[i:i + size]) for i in range(len(words) - size + 1) if size]
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, w in windows:
            for i in range(len(words) - len(w) + 1):
                if words[i:i + len(w)] == w:
                    hit |= set(range(i, i + len(w)))
                    if item_id is not None:
                        found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def sample_rows():
    rng = random.Random(7)
    vocabulary = ["the", "of", "Ñandú", "x1", "über", "and", "is", "THE", "a", "日本"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 25]))) for i in range(30)]
    items += [(30, None), (31, "!!"), (5, items[6][1]), (None, text(12)), (32, "the the the the the the the the the the the")]
    docs = [(i, text(rng.choice([0, 1, 8, 40, 400]))) for i in range(60)]
    for i in range(60, 100):
        source = rng.choice(items)[1] or ""
        cut = rng.randrange(0, 20)
        docs.append((i, text(20) + " " + source[cut:] + " " + text(5)))
    docs += [(100, None), (101, ""), (102, "the " * 3000), (103, docs[70][1])]
    return docs, items


def test_matches_equal_brute_force(spark):
    docs, items = sample_rows()
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found}
    assert got == brute_force(docs, items)
    texts, questions = dict(docs), [words_of(t) for _, t in items]
    for r in found:
        for m in r.matches:
            piece = words_of(texts[r.doc_id])[m.doc_word:m.doc_word + m.n_words]
            assert len(piece) == m.n_words
            assert any(q[m.item_word:m.item_word + m.n_words] == piece for q in questions)


def test_one_word_repeated_in_items_and_texts(spark):
    items = [(1, "0 " * 3000), (2, "0 " * 10), (3, "0 0 0"), (4, "0 " * 3000), (5, "1 0 0 0 0 0 0 0 0 0 0 0 2")]
    docs = [(1, "0 " * 50_000), (2, "x 0 0 y"), (3, "x 0 0 0 y"), (4, "0 " * 12 + "2")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r for r in found.selectExpr("*", "array_max(matches.n_words) AS longest").drop("matches").collect()}
    assert [(rows[i].n_hit, rows[i].item_ids, rows[i].longest) for i in range(1, 5)] == [
        (50_000, ["1", "2", "3", "4", "5"], 3000), (0, [], None), (3, ["3"], 3), (13, ["1", "2", "3", "4", "5"], 12)]


def test_clean_rows_stay_with_all_columns(spark):
    docs, items = sample_rows()
    table = spark.createDataFrame([(i, t, "en", i * 2) for i, t in docs],
                                  "doc_id long, text string, item_id string, n_hit long")
    kept = decontamination.remove_leaks(table, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.schema == table.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, n, _) in brute_force(docs, items).items() if not n}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, none).collect()[0].n_hit == 0
    assert decontamination.find_leaks(docs.limit(0), none).count() == 0


def test_words_do_not_depend_on_where_a_long_text_is_cut(monkeypatch):
    import pyarrow as pa

    batch = pa.record_batch({"text": ["ab, cd" * 50, None, "é" * 300 + " z", "", "one two"]})
    parts = lambda: [text_blocks.word_hashes(d, o) for _, _, d, o in text_blocks.blocks(batch, size=1 << 20)]
    whole = parts()
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 64)
    cut = parts()
    assert [h.tolist() for h, _ in whole] == [h.tolist() for h, _ in cut]
    assert [n.tolist() for _, n in whole] == [n.tolist() for _, n in cut] == [[51, 0, 2, 0, 2]]
