"""Text rules on single texts that repeat a pattern tens of thousands of times.  All texts are made up."""

from pyspark.sql import functions as F

from tonecraft.functions import text as T
from tonecraft.functions import tokens as K
from tonecraft.operators.tagging import fallback_tag
from tonecraft.sources import blocks as B

N = 50_000


def test_numbers_and_hyphenated_words_of_any_length(spark):
    docs = spark.createDataFrame([("7" * N,), ("1." * N,), ("a-" * N + "a",), ("a'" * N,)], "text string")
    rows = docs.select(
        T.strip_numbers(F.col("text")).alias("numbers"), F.size(K.tokens(F.col("text"))).alias("tokens"),
        F.size(K.segments(F.col("text"))).alias("segments"), fallback_tag(F.col("text")).alias("tag")).collect()
    assert [r.numbers for r in rows] == ["", "." * (N // 2), "a-" * N + "a", "a'" * N]
    assert [r.tokens for r in rows] == [1, 2 * N, 1, 2]
    assert [r.segments for r in rows] == [1, 2 * N, 1, 2]
    assert [r.tag for r in rows] == ["NN", ".", "NN", "."]


def test_scores_with_a_trailing_line_end_character_are_rejected(spark):
    block = lambda score: b"review/score: " + score + b"\nreview/text: fine\n"
    rows = [(i, "f", bytearray(block(s))) for i, s in enumerate([b"5.0", b"5.0  ", b"5.0\r", b"5.0\x85", b"N/A"])]
    accepted, rejected = B.parse_review_blocks(spark.createDataFrame(rows, "block_id long, file_name string, block binary"))
    assert sorted(r.block_id for r in accepted.collect()) == [0, 1]
    assert {r.reason for r in rejected.collect()} == {"bad_score"}
