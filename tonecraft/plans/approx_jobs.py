"""Corpus statistics per star rating, sized for very large corpora.

* term counts: opinion-word occurrences per (star, term).  The key space is
  bounded by stars x lexicon, so an exact count with map-side partial
  aggregation shuffles only a few rows per task and costs no more than a
  sketch would; it meets any error bound.
* vocabulary size: HyperLogLog++ (``approx_count_distinct``), which keeps a
  few kilobytes per star instead of every distinct word.
* score quantiles: Greenwald-Khanna summaries (``percentile_approx``) of the
  ensemble score, merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.functions.tokens import tokens, word_tokens
from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.plans import common
from tonecraft.plans.scoring import ensemble_scores

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / QUANTILE_ACCURACY of a group.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def approx_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(score, term, n_est): lexicon-term occurrences per star 1..5."""
    docs = common.reviews(spark, folder).filter(F.col("score").between(1, 5))
    words = docs.select("score", F.explode(word_tokens(tokens(F.col("text")))).alias("word")).select("score", F.lower("word").alias("term"))
    lexicon = broadcast_if_small(common.lexicon(spark, folder).select("term"))
    return (words.join(lexicon, "term", "left_semi")
            .groupBy("score", "term").agg(F.count(F.lit(1)).alias("n_est")))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """(score, n_words_est): estimated distinct lower-cased words per score.

    Repeated rows add no words, so they are not removed first.  A score whose
    reviews have no words gets 0.
    """
    rows = tables.load(spark, folder, "review_rows")
    words = rows.select("score", F.explode_outer(word_tokens(tokens(F.col("text")))).alias("word"))
    return words.groupBy("score").agg(
        F.approx_count_distinct(F.lower("word"), DISTINCT_RSD).alias("n_words_est"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """(score, q, value): ensemble-score quantiles per review score."""
    docs = common.review_texts(spark, folder).select("review_id", "score", "text")
    scored = ensemble_scores(docs.select("review_id", "text"), common.lexicon(spark, folder),
                             common.vectorizer_stop_words(spark, folder),
                             tables.load(spark, folder, "term_scores"))
    joined = scored.select("review_id", F.col("score").alias("ens")).join(
        docs.select("review_id", "score"), "review_id")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = joined.groupBy("score").agg(
        F.percentile_approx("ens", qs, QUANTILE_ACCURACY).alias("_values"))
    return summary.select(
        "score", F.posexplode("_values").alias("_i", "value")).select(
        "score", F.element_at(qs, F.col("_i") + 1).alias("q"), "value")
