"""Positioned token tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecraft.functions.tokens import split_words, tokens


def tokenize_reviews(docs: DataFrame, id_col: str = "review_id") -> DataFrame:
    """(id, pos, token): every token of every text, case and punctuation kept.

    Null, empty and all-whitespace texts give no rows.  The explode keeps the
    input's partitioning, so per-document work downstream needs no shuffle.
    """
    # A plain explode would filter by the number of tokens first and so find them more than once.
    rows = docs.select(id_col, F.posexplode_outer(tokens(F.col("text"))).alias("pos", "token"))
    return rows.filter(F.col("token").isNotNull())


def split_words_table(docs: DataFrame, id_col: str = "review_id") -> DataFrame:
    """(id, pos, word): pieces between single spaces, empty pieces kept."""
    return docs.select(id_col, F.posexplode(split_words(F.col("text"))).alias("pos", "word"))
