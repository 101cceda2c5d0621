"""Spelling correction against a frequency dictionary, as joins.

Every distinct word is corrected once.  A lower-cased word that is in the
dictionary is its own correction; otherwise the most frequent dictionary
word at edit distance 1 wins, then at distance 2 (ties to the smaller word),
and a word with no such neighbour is kept as written.  Edit distance counts
insertions, deletions, substitutions and swaps of neighbours, each as 1.

Candidates come from a symmetric-deletion join (Bocek et al. 2007): a word
and a dictionary entry within distance 2 always share a variant made by
deleting at most two characters from each, so joining on those variants
finds every candidate without comparing all pairs.  Only the candidate
pairs get an exact distance.  Words longer than the longest dictionary word
plus two cannot have a neighbour and skip the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecraft.operators.lookup import broadcast_if_small

MAX_DISTANCE = 2


def _after_swap(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Whether ``a`` and ``b`` first differ by a swap of neighbours, and what follows those two characters."""
    alike = F.size(F.filter(F.sequence(F.lit(0), F.char_length(a)), lambda i: F.left(a, i) == F.left(b, i)))
    pair = lambda text: F.substring(text, alike, F.lit(2))
    swapped = (F.char_length(pair(a)) == 2) & (F.reverse(pair(a)) == pair(b))
    return swapped, F.substring(a, alike + 2, F.char_length(a)), F.substring(b, alike + 2, F.char_length(b))


def near_distance(a: Column, b: Column) -> Column:
    """The edit distance of two strings if it is at most 2, else null.

    The built-in distance counts a swap of neighbours as 2.  Where a swap saves
    an edit, it is either the first or the last of the edits, so looking at the
    first difference from either end finds it.
    """
    plain = F.levenshtein(a, b, 2 * MAX_DISTANCE)
    swapped, rest_a, rest_b = _after_swap(a, b)
    again, end_a, end_b = _after_swap(rest_a, rest_b)
    last, start_a, start_b = _after_swap(F.reverse(a), F.reverse(b))
    return (F.when(plain.isin(0, 1), plain)
            .when((plain == 2) & swapped & (rest_a == rest_b), 1)
            .when(plain == 2, 2)
            .when((plain > 2) & swapped & ((F.levenshtein(rest_a, rest_b) == 1) | (again & (end_a == end_b))), 2)
            .when((plain > 2) & last & (F.levenshtein(start_a, start_b) == 1), 2))


def with_deletion_variants(df: DataFrame, word_col: str, out_col: str = "variant") -> DataFrame:
    """Explode each word into itself and its one- and two-deletion variants."""
    one = (df.withColumn("_n", F.char_length(word_col))
           .withColumn("_d1", F.expr(
               f"if(_n >= 1, transform(sequence(1, _n), i -> "
               f"concat(substring({word_col}, 1, i - 1), substring({word_col}, i + 1))), "
               f"array())")))
    two = one.withColumn("_d2", F.expr(
        "if(_n >= 2, flatten(transform(_d1, v -> transform(sequence(1, _n - 1), j -> "
        "concat(substring(v, 1, j - 1), substring(v, j + 1))))), array())"))
    variants = F.array_distinct(F.concat(F.array(F.col(word_col)), "_d1", "_d2"))
    return two.select(*df.columns, F.explode(variants).alias(out_col))


def correct_words(words: DataFrame, dictionary: DataFrame, word_col: str = "token") -> DataFrame:
    """(word_col, correction) for every distinct value of ``word_col``."""
    dict_words = dictionary.select(F.col("word").alias("cand"), "freq")
    longest = dict_words.agg(F.max(F.char_length("cand"))).first()[0] or 0
    distinct = words.select(word_col).distinct().withColumn("_l", F.lower(word_col))
    lowers = (distinct.select("_l").distinct()
              .filter(F.char_length("_l") <= longest + MAX_DISTANCE))
    dict_variants = broadcast_if_small(with_deletion_variants(dict_words, "cand"))
    pairs = (with_deletion_variants(lowers, "_l")
             .join(dict_variants, "variant")
             .select("_l", "cand", "freq").distinct())
    scored = pairs.withColumn("dist", near_distance(F.col("_l"), F.col("cand"))).filter("dist is not null")
    best = scored.groupBy("_l").agg(
        F.min_by("cand", F.struct("dist", (-F.col("freq")).alias("nf"), "cand")).alias("_best"))
    return (distinct.join(best, "_l", "left")
            .select(word_col, F.coalesce("_best", word_col).alias("correction")))
