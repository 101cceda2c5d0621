"""Block parsing and its audit against a plain-Python parser; model and vector
round trips; the approximate corpus statistics against exact counts; the
star-balanced sample's sizes."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tonecraft.functions.tokens import WORD_REGEX, tokens
from tonecraft.plans import (approx_jobs, common, ingest, sampling_jobs, scoring, vectorizing)

VALID_SCORE = re.compile(r"[0-9]\.[0-9] *")


def parse_block(raw: bytes):
    """(declared, score or None, text or None) of one block, by the format rules."""
    s = raw.decode("latin-1")
    lines = s.split("\n")
    score_line = text_line = None
    text_ended = False
    for i, line in enumerate(lines):
        if score_line is None and line.startswith("review/score: "):
            score_line = line[len("review/score: "):]
        if text_line is None and line.startswith("review/text: "):
            text_line = line[len("review/text: "):]
            text_ended = i < len(lines) - 1
    score = int(score_line[0]) if score_line is not None and VALID_SCORE.fullmatch(score_line) else None
    text = text_line if text_line is not None and text_ended else None
    return s.startswith("product"), score, text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_read_review_blocks_and_audit_match_a_plain_parser(spark, folder):
    table = pq.read_table(os.path.join(folder, "review_blocks.parquet")).to_pylist()
    want, audit = set(), {}
    for row in table:
        declared, score, text = parse_block(row["block"])
        if score is not None and text is not None:
            want.add((row["block_id"], row["file_name"], score, text))
        a = audit.setdefault(row["file_name"], [0, 0, 0, 0, 0])
        for i, flag in enumerate((True, declared, score is not None, text is not None,
                                  score is not None and text is not None)):
            a[i] += int(flag)
    got = {tuple(r) for r in ingest.read_review_blocks(spark, folder).collect()}
    assert got == want
    audited = {r.file_name: [r.n_rows, r.n_declared, r.n_scores, r.n_texts, r.n_accepted]
               for r in ingest.audit_ingest(spark, folder).filter("source = 'blocks'").collect()}
    assert audited == audit


def test_term_model_round_trip_equals_the_fit(spark, folder):
    loaded = {tuple(r) for r in ingest.term_model_io(spark, folder).collect()}
    fitted = {tuple(r) for r in vectorizing.fit_tfidf(spark, folder).collect()}
    assert loaded == fitted


def test_word_vectors_round_trip_value_by_value(spark, folder):
    source = {r.word: list(r.vector) for r in spark.read.parquet(
        os.path.join(folder, "word_vectors.parquet")).collect()}
    out = ingest.word_vectors_io(spark, folder).collect()
    for copy in ("table", "text"):
        got = {r.word: list(r.vector) for r in out if r.copy == copy}
        assert got == source, copy


def test_vocabulary_size_estimate_within_five_percent(spark, folder):
    docs = common.reviews(spark, folder)
    words = (docs.select("score", F.explode(tokens(F.col("text"))).alias("t"))
             .filter(F.col("t").rlike(WORD_REGEX))
             .groupBy("score").agg(F.countDistinct(F.lower("t")).alias("n")))
    exact = {r.score: r.n for r in words.collect()}
    est = {r.score: r.n_words_est for r in approx_jobs.approx_vocabulary_size(spark, folder).collect()}
    assert set(est) >= set(exact)
    for score, n in exact.items():
        assert abs(est[score] - n) <= 0.05 * n + 1, (score, n, est[score])


def test_term_counts_estimates_are_close_to_exact(spark, folder):
    lexicon = common.lexicon(spark, folder).select("term")
    docs = common.reviews(spark, folder).filter(F.col("score").between(1, 5))
    occ = (docs.select("score", F.explode(tokens(F.col("text"))).alias("t"))
           .filter(F.col("t").rlike(WORD_REGEX))
           .select("score", F.lower("t").alias("term"))
           .join(lexicon, "term"))
    exact = {(r.score, r.term): r.c for r in occ.groupBy("score", "term").agg(F.count("*").alias("c")).collect()}
    totals = {}
    for (s, _), c in exact.items():
        totals[s] = totals.get(s, 0) + c
    est = {(r.score, r.term): r.n_est for r in approx_jobs.approx_term_counts(spark, folder).collect()}
    for key, n in est.items():
        assert exact.get(key, 0) > 0, key
    for key, c in exact.items():
        if c >= 0.001 * totals[key[0]]:
            assert abs(est[key] - c) <= 0.01 * c, (key, c, est.get(key))


def test_score_quantiles_are_ordered_and_within_range(spark, folder):
    q = approx_jobs.approx_score_quantiles(spark, folder).collect()
    scores = scoring.score_ensemble(spark, folder).join(
        common.reviews(spark, folder).select("review_id", F.col("score").alias("star")), "review_id")
    bounds = {r.star: (r.lo, r.hi) for r in scores.groupBy("star").agg(
        F.min("score").alias("lo"), F.max("score").alias("hi")).collect()}
    by_star = {}
    for r in q:
        by_star.setdefault(r.score, []).append((r.q, r.value))
    for star, pairs in by_star.items():
        values = [v for _, v in sorted(pairs)]
        assert values == sorted(values)
        lo, hi = bounds[star]
        assert lo - 1e-9 <= values[0] and values[-1] <= hi + 1e-9


def test_sample_per_star_sizes(spark, folder):
    sample = sampling_jobs.sample_per_star(spark, folder, lim=12)
    rows = sample.collect()
    assert len({r.review_id for r in rows}) == len(rows)
    sizes = {r.score: r.n for r in common.reviews(spark, folder).filter(
        F.col("score").between(1, 5)).groupBy("score").agg(F.count("*").alias("n")).collect()}
    for star in range(1, 6):
        assert sum(1 for r in rows if r.score == star) == min(sizes.get(star, 0), 12 // 5)
    again = {r.review_id for r in sampling_jobs.sample_per_star(spark, folder, lim=12).collect()}
    assert again == {r.review_id for r in rows}
