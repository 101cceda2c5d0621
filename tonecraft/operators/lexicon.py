"""Opinion lexicon and stop lists built from their raw word-list tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecraft.operators.lookup import collect_small

POSITIVE_LIST = "positive-words.txt"
NEGATIVE_LIST = "negative-words.txt"

# Which stop_terms lists make up each stop list.
STOP_LIST_PARTS = {
    "cleaner": ("english", "cleaner_extra"),
    "vectorizer": ("english", "vectorizer_extra"),
}

_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def build_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """Distinct union of the positive and negative word lists.

    Lines are stripped of surrounding whitespace; blank lines and ``;``
    comments are dropped.  Case is kept, and each term records which of the
    two lists it came from (a term may be in both).
    """
    terms = (lexicon_lines
             .select("list_name", F.regexp_replace("line", _EDGE_SPACE, "").alias("term"))
             .filter((F.col("term") != "") & ~F.col("term").startswith(";")))
    return (terms.groupBy("term")
            .agg(F.max(F.col("list_name") == POSITIVE_LIST).alias("is_pos"),
                 F.max(F.col("list_name") == NEGATIVE_LIST).alias("is_neg")))


def build_stop_lists(stop_terms: DataFrame) -> DataFrame:
    """The ``cleaner`` and ``vectorizer`` stop lists as (list, term) rows.

    Each list is the English base list plus its own extras, plus the
    apostrophe-free form of every term that has an apostrophe.
    """
    rows = None
    for name, members in STOP_LIST_PARTS.items():
        part = (stop_terms.filter(F.col("list_name").isin(*members))
                .select(F.lit(name).alias("list"), "term"))
        rows = part if rows is None else rows.unionByName(part)
    bare = (rows.filter(F.col("term").contains("'"))
            .select("list", F.regexp_replace("term", "'", "").alias("term")))
    return rows.unionByName(bare).distinct()


def stop_words(stop_terms: DataFrame, list_name: str) -> list[str]:
    """The terms of one stop list as a Python list (size-checked)."""
    lists = build_stop_lists(stop_terms).filter(F.col("list") == list_name)
    return collect_small(lists, "term")
