"""Each job against its reference SQL, run by DuckDB over the same tables.

The SQL states what a job returns independently of how the Spark plan
computes it; results are compared as multisets of rows, doubles rounded.
"""

import math
import os

import duckdb
import pytest

from tonecraft.plans import ingest, opinions, sampling_jobs, scoring, text_jobs, vectorizing
from tonecraft.sources import polarity

CASES = {
    "lower_ascii": (text_jobs.lower_ascii, text_jobs.LOWER_ASCII_SQL),
    "keep_alphanumeric": (text_jobs.keep_alphanumeric, text_jobs.KEEP_ALPHANUMERIC_SQL),
    "strip_html": (text_jobs.strip_html, text_jobs.STRIP_HTML_SQL),
    "blank_punctuation": (text_jobs.blank_punctuation, text_jobs.BLANK_PUNCTUATION_SQL),
    "strip_numbers": (text_jobs.strip_numbers, text_jobs.STRIP_NUMBERS_SQL),
    "admit_reviews": (text_jobs.admit_reviews, text_jobs.ADMIT_REVIEWS_SQL),
    "encode_polarity": (text_jobs.encode_polarity, text_jobs.ENCODE_POLARITY_SQL),
    "read_polarity_lines": (ingest.read_polarity_lines, polarity.PARSED_POLARITY_LINES_SQL),
    "project_reviews": (sampling_jobs.project_reviews, sampling_jobs.PROJECT_REVIEWS_SQL),
    "limit_reviews": (sampling_jobs.limit_reviews, sampling_jobs.LIMIT_REVIEWS_SQL),
    "slice_reviews": (sampling_jobs.slice_reviews, sampling_jobs.SLICE_REVIEWS_SQL),
    "split_train_test": (sampling_jobs.split_train_test, sampling_jobs.SPLIT_TRAIN_TEST_SQL),
    "head_per_polarity": (sampling_jobs.head_per_polarity, sampling_jobs.HEAD_PER_POLARITY_SQL),
    "class_counts": (scoring.class_counts, scoring.CLASS_COUNTS_SQL),
    "score_polarity": (scoring.score_polarity, scoring.SCORE_POLARITY_SQL),
    "score_valence": (scoring.score_valence, scoring.SCORE_VALENCE_SQL),
    "confusion_counts": (scoring.confusion_counts, scoring.CONFUSION_COUNTS_SQL),
    "binary_metrics": (scoring.binary_metrics, scoring.BINARY_METRICS_SQL),
    "confusion_matrix": (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    "accuracy_report": (scoring.accuracy_report, scoring.ACCURACY_REPORT_SQL),
    "opinion_words_by_star": (opinions.opinion_words_by_star, opinions.OPINION_WORDS_BY_STAR_SQL),
    "build_lexicon": (vectorizing.build_lexicon, vectorizing.BUILD_LEXICON_SQL),
    "build_stop_lists": (vectorizing.build_stop_lists, vectorizing.BUILD_STOP_LISTS_SQL),
    "split_words": (vectorizing.split_words, vectorizing.SPLIT_WORDS_SQL),
    "tokenize_reviews": (vectorizing.tokenize, vectorizing.TOKENIZE_REVIEWS_SQL),
    "tag_tokens": (vectorizing.tag_tokens, vectorizing.TAG_TOKENS_SQL),
    "extract_terms": (vectorizing.extract_terms, vectorizing.EXTRACT_TERMS_SQL),
    "fit_counts": (vectorizing.fit_counts, vectorizing.FIT_COUNTS_SQL),
    "list_vocabulary": (vectorizing.list_vocabulary, vectorizing.LIST_VOCABULARY_SQL),
    "transform_counts": (vectorizing.transform_counts, vectorizing.TRANSFORM_COUNTS_SQL),
    "fit_tfidf": (vectorizing.fit_tfidf, vectorizing.FIT_TFIDF_SQL),
    "class_term_means": (vectorizing.class_term_means, vectorizing.CLASS_TERM_MEANS_SQL),
    "top_adjectives": (vectorizing.top_adjectives, vectorizing.TOP_ADJECTIVES_SQL),
    "transform_tfidf": (vectorizing.transform_tfidf, vectorizing.TRANSFORM_TFIDF_SQL),
}

TABLES = ("review_rows", "polarity_lines", "submissions", "lexicon_lines", "stop_terms",
          "word_tags", "term_scores")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = _rows(job(spark, folder).collect())
    want = _rows(_duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
