"""Whole jobs on small made-up tables with results worked out by hand, and laws on the given tables."""

import random

import pytest
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.functions.text import strip_html
from tonecraft.plans import analysis, approx_jobs, ingest, opinions, scoring, text_jobs
from tonecraft.sources.polarity import parse_polarity_lines


@pytest.fixture
def folder(spark, tmp_path):
    """Write made-up tables into a folder: call with the name, rows and schema of each."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


REVIEWS = "review_id long, chunk_file string, row_no long, score int, text string"


def test_each_cleaning_step_switched_in_turn(spark, folder):
    folder("review_rows", [(1, "a", 1, 5, "The <b>plot</b> was GOOD, 10/10!"), (2, "a", 2, 5, None), (3, "a", 3, 1, "")], REVIEWS)
    folder("stop_terms", [("the", "english"), ("was", "english")], "term string, list_name string")
    path = folder("spell_words", [(w, 9) for w in ("the", "plot", "was", "good")], "word string, freq long")
    rows = {(r.flags, r.review_id): r.text for r in text_jobs.clean_text_flags(spark, path).collect()}
    assert len(rows) == 3 * len(text_jobs.FLAG_SETS)
    want = {"default": "plot good", "no_spell": "plot good", "no_stop": "the plot was good",
            "no_punct": "plot good , / !", "no_lower": "the plot good"}
    assert {k: rows[k, 1] for k in want} == want
    assert {rows[k, 2] for k in text_jobs.FLAG_SETS} == {None} and {rows[k, 3] for k in text_jobs.FLAG_SETS} == {""}


def test_opinion_words_of_each_polarity(spark, folder):
    lines = ['"a good film",pos', '"nothing here",pos', '"bad bad, so bad",neg', "rejected"]
    folder("polarity_lines", [(i, "f", i, t) for i, t in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    folder("lexicon_lines", [(1, "positive-words.txt", 1, "good"), (2, "negative-words.txt", 1, "bad")],
           "line_id long, list_name string, line_no int, line string")
    folder("stop_terms", [("the", "english")], "term string, list_name string")
    path = folder("word_tags", [("good", "JJ"), ("bad", "JJ")], "word string, tag string")
    rows = {(r.label, r.scope, r.rank): (r.term, r.mean_weight) for r in opinions.opinion_words_by_polarity(spark, path).collect()}
    uni = {("pos", 1): ("good", 0.5), ("pos", 2): ("bad", 0.0), ("neg", 1): ("bad", 1.0), ("neg", 2): ("good", 0.0)}
    assert rows == {(label, scope, rank): v for (label, rank), v in uni.items() for scope in ("uni", "all")}


def test_converted_polarity_files_equal_parsed_and_cleaned_lines(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    lines, _ = parse_polarity_lines(tables.load(spark, path, "polarity_lines"))
    want = lines.select("file_name", "score", strip_html(F.col("text")).alias("text")).collect()
    assert sorted(ingest.convert_polarity_corpus(spark, path).collect()) == sorted(want)


def test_saved_classifier_scores_by_text_alone(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    reviews = tables.distinct_reviews(tables.load(spark, path, "review_rows")).filter(F.col("text").isNotNull())
    scored = scoring.score_model_batch(spark, path).join(reviews, "review_id").select("p", F.lower("text").alias("text"), reviews["score"])
    scored = scored.toPandas()
    assert len(scored) == reviews.count() and scored["p"].between(0, 1).all()
    assert (scored.groupby("text")["p"].agg(lambda p: p.max() - p.min()) < 1e-9).all()
    assert scored[scored.score >= 4]["p"].mean() > scored[scored.score <= 2]["p"].mean() + 0.1


def test_moves_count_from_the_previous_one_or_from_home(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.randrange(50), 4, rng.randrange(9)) for i in range(300)]
    table = spark.createDataFrame(rows, "move_id long, submit_id long, ts long, home int, bucket int").repartition(7)
    want, last = {}, {}
    for move, submission, _, home, bucket in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want[move] = bucket - last.get(submission, home)
        last[submission] = bucket
    assert {r.move_id: r.moved for r in analysis.with_previous_bucket(table).collect()} == want


def test_scores_without_words_get_a_vocabulary_of_zero(spark, folder):
    path = folder("review_rows", [(1, "a", 1, 5, "one two Two"), (2, "a", 2, 1, ""), (3, "a", 3, 1, None)], REVIEWS)
    assert {r.score: r.n_words_est for r in approx_jobs.approx_vocabulary_size(spark, path).collect()} == {5: 2, 1: 0}
