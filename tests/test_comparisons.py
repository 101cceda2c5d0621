"""Jobs that compare classifiers, rate rewrites and sum up products, against their parts and plain Python."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import terms
from tonecraft.plans import analysis, classifiers, common, products, scoring
from tonecraft.sources.blocks import parse_review_blocks
from tonecraft.sources.polarity import parse_polarity_lines


def test_all_classifiers_see_the_same_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r.classifier: r for r in classifiers.compare_classifiers(spark, folder).collect()}
    assert set(rows) == {"model", "polarity", "valence", "ensemble"}
    lines, _ = parse_polarity_lines(tables.load(spark, folder, "polarity_lines"))
    ordered = lines.orderBy("file_name", "line_no", "line_id").collect()
    held_out = ordered[int(len(ordered) * 0.75):]
    assert {r.n for r in rows.values()} == {len(held_out)}
    docs = spark.createDataFrame([(r.line_id, r.text) for r in held_out], "line_id long, text string")
    words = {r.line_id: r for r in scoring.C.lexicon_scores(docs, tables.load(spark, folder, "term_scores"), "line_id").collect()}
    for name in ("polarity", "valence"):
        right = sum((1 if words[r.line_id][name] > 0 else -1) == r.score for r in held_out)
        assert rows[name].accuracy == pytest.approx(right / len(held_out))


def test_stars_are_predicted_better_than_by_chance(spark, data_dir):
    rows = classifiers.train_star_classifier(spark, os.path.join(data_dir, "sf0.01")).collect()
    right = defaultdict(list)
    for r in rows:
        right[r.score].append(r.score == r.predicted)
    assert len(rows) >= 200 and sum(sum(x) / len(x) for x in right.values()) / len(right) >= 0.25


def test_rewrites_follow_the_slider(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {r.steps: r for r in analysis.evaluate_rewrites(spark, folder).collect()}
    assert rows[0].mean_after == pytest.approx(rows[0].mean_before) and rows[0].share_toward is None
    analyses = analysis.analyze_submissions(spark, folder).filter("status = 'ok'")
    assert rows[0].n == analyses.count()
    assert sum(r.n for r in rows.values()) == analyses.agg(F.sum(F.size("edges"))).first()[0]
    assert rows[1].mean_after > rows[1].mean_before and rows[-1].mean_after < rows[-1].mean_before


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_products_are_summed_up(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    got = {r["product"]: r for r in products.summarize_products(spark, folder).collect()}
    raw = tables.load(spark, folder, "review_blocks")
    accepted, _ = parse_review_blocks(raw)
    blocks = {}
    for r in accepted.join(raw.select("block_id", "block"), "block_id").orderBy("block_id").collect():
        blocks.setdefault(bytes(r.block), r)
    lexicon = {r.term: (r.is_pos, r.is_neg) for r in common.lexicon(spark, folder).collect()}
    docs = spark.createDataFrame([(r.block_id, r.text) for r in blocks.values()], "review_id long, text string")
    held = defaultdict(set)
    for r in terms.extract_terms(docs, common.vectorizer_stop_words(spark, folder)).collect():
        held[r.review_id].add(r.term)
    by_product = defaultdict(list)
    for block, r in blocks.items():
        line = next((x for x in block.split(b"\n") if x.startswith(b"product/productId: ")), None)
        by_product[line and line[19:].decode("latin-1")].append(r)
    assert set(got) == set(by_product)
    for product, own in by_product.items():
        counts = Counter(t for r in own for t in held[r.block_id])
        top = lambda side: [t for t, _ in sorted(((t, n) for t, n in counts.items() if lexicon.get(t) == side), key=lambda x: (-x[1], x[0]))[:5]]
        assert got[product].n_reviews == len(own)
        assert got[product].mean_stars == pytest.approx(sum(r.score for r in own) / len(own))
        assert (got[product].praised, got[product].criticized) == (top((True, False)), top((False, True)))
