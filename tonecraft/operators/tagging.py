"""Part-of-speech tags from a word -> tag table with simple fallbacks.

A token takes the tag of the equal word, else of its lower-cased form, else
a suffix rule (``-ly`` RB, ``-ing`` VBG, ``-ed`` VBD), else NN for any other
word; punctuation and symbol tokens get ``.``.  Context is never used, so
equal tokens get equal tags everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecraft.functions.tokens import WORD_PATTERN
from tonecraft.operators.lookup import broadcast_if_small

# Tags that mark an opinion feature: adjectives, adverbs and gerunds.
ALLOWED_TAGS = ("JJ", "JJR", "JJS", "RB", "RBR", "RBS", "VBG")

_WHOLE_WORD = "^(?:" + WORD_PATTERN + ")$"


def fallback_tag(token: Column) -> Column:
    """Tag for a token missing from the table."""
    low = F.lower(token)
    return (F.when(~token.rlike(_WHOLE_WORD), F.lit("."))
            .when(low.endswith("ly"), F.lit("RB"))
            .when(low.endswith("ing"), F.lit("VBG"))
            .when(low.endswith("ed"), F.lit("VBD"))
            .otherwise(F.lit("NN")))


def with_tags(df: DataFrame, word_tags: DataFrame, token_col: str = "token",
              tag_col: str = "tag") -> DataFrame:
    """Add ``tag_col`` to ``df`` for the strings in ``token_col``.

    Two lookups into the (size-checked, broadcast) tag table: the token as
    written and lower-cased.
    """
    tags = broadcast_if_small(word_tags.select("word", "tag"))
    exact = tags.select(F.col("word").alias("_tw_exact"), F.col("tag").alias("_tag_exact"))
    lower = tags.select(F.col("word").alias("_tw_lower"), F.col("tag").alias("_tag_lower"))
    out = (df.join(exact, F.col(token_col) == F.col("_tw_exact"), "left")
           .join(lower, F.lower(F.col(token_col)) == F.col("_tw_lower"), "left"))
    tag = F.coalesce("_tag_exact", "_tag_lower", fallback_tag(F.col(token_col)))
    return out.withColumn(tag_col, tag).drop("_tw_exact", "_tag_exact", "_tw_lower", "_tag_lower")


def is_allowed(tag: Column) -> Column:
    """True for adjective, adverb and gerund tags."""
    return tag.isin(*ALLOWED_TAGS)
