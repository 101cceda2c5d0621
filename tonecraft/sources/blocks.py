"""Raw star-rated review dumps: one ``key: value`` record block per row.

Blocks are bytes in ISO-8859-1 (every byte is the code point of the same
number).  Each block is parsed on its own, so one malformed record only
rejects itself: accepted blocks give (block_id, file_name, score, text) and
rejected ones go to a quarantine table with the reason.  All of it is one
map-only stage over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (?m): ^ and $ at line starts and ends; (?d): only LF ends a line, so the
# decoded byte 0x85 (NEL) stays inside a line.
_SCORE_LINE = r"(?md)^review/score: (.*)$"
# \z, as $ also matches before a last CR or NEL.
_VALID_SCORE = r"^[0-9]\.[0-9] *\z"
_TEXT_LINE = r"(?md)^review/text: ([^\n]*)(\n?)"
_HAS_TEXT_LINE = r"(?md)^review/text: "


def decoded_block(block: Column) -> Column:
    """The block as text, one character per byte."""
    return F.decode(block, "ISO-8859-1")


def _parts(blocks: DataFrame) -> DataFrame:
    raw = decoded_block(F.col("block"))
    return (blocks.select("block_id", "file_name", raw.alias("_raw"))
            .select(
                "block_id", "file_name",
                F.col("_raw").startswith("product").alias("declared"),
                F.col("_raw").rlike(r"(?md)^review/score: ").alias("has_score_line"),
                F.regexp_extract("_raw", _SCORE_LINE, 1).alias("score_value"),
                F.col("_raw").rlike(_HAS_TEXT_LINE).alias("has_text_line"),
                F.regexp_extract("_raw", _TEXT_LINE, 1).alias("text_value"),
                (F.regexp_extract("_raw", _TEXT_LINE, 2) == "\n").alias("text_ended"))
            .withColumn("score_ok", F.col("has_score_line") & F.col("score_value").rlike(_VALID_SCORE))
            .withColumn("text_ok", F.col("has_text_line") & F.col("text_ended")))


def parsed_blocks(blocks: DataFrame) -> DataFrame:
    """Every block with what was found in it: score and text if it is accepted, else the reason why not.

    A block is accepted with a ``review/score: D.D`` line (trailing spaces
    allowed) and a ``review/text: `` line ended by a line feed; the first
    line of a repeated key counts.  The score is the digit before the dot and
    the text the rest of the text line, kept exactly.
    """
    reason = (F.when(~F.col("has_score_line"), F.lit("no_score_line"))
              .when(~F.col("score_ok"), F.lit("bad_score"))
              .when(~F.col("has_text_line"), F.lit("no_text_line"))
              .when(~F.col("text_ok"), F.lit("truncated_text")))
    accepted = F.col("score_ok") & F.col("text_ok")
    return _parts(blocks).select(
        "block_id", "file_name", "declared", "score_ok", "text_ok", reason.alias("reason"),
        F.when(accepted, F.substring("score_value", 1, 1).cast("int")).alias("score"),
        F.when(accepted, F.col("text_value")).alias("text"))


def parse_review_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted rows (block_id, file_name, score, text), and the rejected ones with the reason."""
    parsed = parsed_blocks(blocks)
    return (parsed.filter("reason IS NULL").select("block_id", "file_name", "score", "text"),
            parsed.filter("reason IS NOT NULL").select("block_id", "file_name", "reason"))


def rejected_per_file(rejected: DataFrame) -> DataFrame:
    """(file_name, n_rejected): rejected record counts per input file."""
    return rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rejected"))


def audit_blocks(parsed: DataFrame) -> DataFrame:
    """Per file of ``parsed_blocks``: rows, declared records, valid scores, valid texts, accepted."""
    return (parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("declared").alias("n_declared"),
        F.count_if("score_ok").alias("n_scores"),
        F.count_if("text_ok").alias("n_texts"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"))
        .select(F.lit("blocks").alias("source"), "*"))
