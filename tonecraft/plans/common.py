"""Inputs shared by the jobs: deduplicated tables, word lists and models.

Every job takes the folder holding the tables.  The helpers here read only
the columns a job needs, so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import lexicon as lex
from tonecraft.operators import terms
from tonecraft.session import checkpoint_root


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct review_rows, hash-partitioned by review_id."""
    return tables.distinct_reviews(tables.load(spark, folder, "review_rows"))


def review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviews with non-null text: the documents of the term models."""
    return reviews(spark, folder).filter(F.col("text").isNotNull())


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, score) of the distinct reviews with text; no text is shuffled."""
    rows = tables.load(spark, folder, "review_rows").filter(F.col("text").isNotNull())
    return tables.distinct_reviews(rows.select("review_id", "score"))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lex.build_lexicon(tables.load(spark, folder, "lexicon_lines"))


def stop_words(spark: SparkSession, folder: str, list_name: str) -> list[str]:
    return lex.stop_words(tables.load(spark, folder, "stop_terms"), list_name)


def vectorizer_stop_words(spark: SparkSession, folder: str) -> list[str]:
    return stop_words(spark, folder, "vectorizer")


def lexicon_counts(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("score",)) -> DataFrame:
    """(review_id, keep..., term, tf) lexicon-term counts of every review, written once.

    The reviews are deduplicated and tokenized once; the compact count table
    is checkpointed to the shared folder, so fitting the term model and
    weighting the reviews both read it instead of tokenizing the corpus again.
    """
    checkpoint_root(spark)
    counts = terms.vocabulary_term_counts(review_texts(spark, folder), lexicon(spark, folder),
                                          vectorizer_stop_words(spark, folder), keep=keep)
    return counts.checkpoint(eager=True)


def tfidf_model(spark: SparkSession, folder: str, counts: DataFrame | None = None) -> DataFrame:
    """The TF-IDF term model fitted on the review corpus over the lexicon.

    The document count needs only review ids, so it shuffles no text.
    """
    n_docs = scored_documents(spark, folder).count()
    if counts is None:
        return terms.fit_tfidf(review_texts(spark, folder), lexicon(spark, folder),
                               vectorizer_stop_words(spark, folder), n_docs=n_docs)
    return terms.fit_tfidf_from_counts(counts, lexicon(spark, folder), n_docs)
