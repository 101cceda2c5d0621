"""Loading the review tables and the shared first steps over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "review_blocks", "review_rows", "polarity_lines", "submissions",
    "slider_moves", "lexicon_lines", "term_scores", "word_vectors",
    "word_tags", "spell_words", "stop_terms",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_reviews(review_rows: DataFrame) -> DataFrame:
    """Drop repeated review rows.

    Rows that share a review_id are verbatim copies (a retried write), so one
    row per id is kept.  The shuffle this needs hash-partitions the result by
    review_id, which every later per-review aggregate and window reuses.
    """
    return review_rows.dropDuplicates(["review_id"])


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submit_id; repeated deliveries are identical copies."""
    return submissions.dropDuplicates(["submit_id"])


def distinct_moves(slider_moves: DataFrame) -> DataFrame:
    """One row per move_id; repeated deliveries are identical copies."""
    return slider_moves.dropDuplicates(["move_id"])
