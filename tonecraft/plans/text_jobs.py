"""Jobs that apply one text rule, or the whole cleaning chain, to reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.functions import text as T
from tonecraft.operators.cleaning import CleanerFlags, clean_column, correct_text
from tonecraft.operators.cleaning import clean_text as clean
from tonecraft.operators.spelling import correct_words
from tonecraft.operators.tokenize import tokenize_reviews
from tonecraft.functions.tokens import is_word
from tonecraft.plans import common


def _apply(spark: SparkSession, folder: str, rule) -> DataFrame:
    return common.reviews(spark, folder).select("review_id", rule(F.col("text")).alias("text"))


def repair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw block decoded as Windows-1252."""
    raw = tables.load(spark, folder, "review_blocks")
    return raw.select("block_id", T.repair_encoding(F.col("block")).alias("text"))


def keep_alphanumeric(spark: SparkSession, folder: str) -> DataFrame:
    return _apply(spark, folder, T.keep_alphanumeric)


def lower_ascii(spark: SparkSession, folder: str) -> DataFrame:
    return _apply(spark, folder, T.lower_ascii)


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    return _apply(spark, folder, T.strip_html)


def blank_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return _apply(spark, folder, T.blank_punctuation)


def strip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return _apply(spark, folder, T.strip_numbers)


def remove_stop_phrases(spark: SparkSession, folder: str) -> DataFrame:
    stop = common.stop_words(spark, folder, "cleaner")
    return _apply(spark, folder, lambda c: T.remove_stop_phrases(c, stop))


def clean_text(spark: SparkSession, folder: str, flags: CleanerFlags = CleanerFlags()) -> DataFrame:
    """The cleaning chain with the default flags, spelling included."""
    stop = common.stop_words(spark, folder, "cleaner")
    docs = common.reviews(spark, folder).select("review_id", "text")
    return clean(docs, stop, tables.load(spark, folder, "spell_words"), flags).select(
        "review_id", "text")


# The default chain, and the chain with each step switched in turn.
FLAG_SETS = {
    "default": CleanerFlags(),
    "alpha_numeric": CleanerFlags(alpha_numeric=True),
    "no_stop": CleanerFlags(stop=False),
    "no_punct": CleanerFlags(punct=False),
    "no_num": CleanerFlags(num=False),
    "no_html": CleanerFlags(html=False),
    "no_spell": CleanerFlags(spell=False),
    "no_lower": CleanerFlags(lower=False),
}


def clean_text_flags(spark: SparkSession, folder: str) -> DataFrame:
    """(flags, review_id, text): every review cleaned under each of FLAG_SETS.

    All flag sets but the one without spelling share one correction of the
    distinct words that any of them leaves.
    """
    stop = common.stop_words(spark, folder, "cleaner")
    docs = common.reviews(spark, folder).select("review_id", "text")

    def cleaned(names: list[str]) -> DataFrame:
        variants = F.array(*[F.struct(F.lit(n).alias("flags"), clean_column(F.col("text"), FLAG_SETS[n], stop).alias("text"))
                             for n in names])
        return docs.select("review_id", F.inline(variants))

    spelled = cleaned([n for n, f in FLAG_SETS.items() if f.spell]).withColumn("key", F.struct("flags", "review_id"))
    corrected = correct_text(spelled, tables.load(spark, folder, "spell_words"), "key")
    columns = ["flags", "review_id", "text"]
    return corrected.select(columns).union(cleaned([n for n, f in FLAG_SETS.items() if not f.spell]).select(columns))


def admitted_submissions(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the interactive input rules; return (admitted, dropped).

    Text is cut to printable ASCII and 400 characters; null, empty and
    nothing-left texts are dropped.  Repeated deliveries give one row.
    """
    subs = tables.distinct_submissions(submissions)
    ruled = subs.withColumn("_admitted", T.printable_ascii(F.col("text")))
    ok = F.col("_admitted").isNotNull() & (F.col("_admitted") != "")
    admitted = ruled.filter(ok).withColumn("text", F.col("_admitted")).drop("_admitted")
    dropped = ruled.filter(~ok | F.col("_admitted").isNull()).drop("_admitted")
    return admitted, dropped


def admit_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """(submit_id, text) for every submission that passes the input rules."""
    admitted, dropped = admitted_submissions(tables.load(spark, folder, "submissions"))
    print(f"submissions dropped by the input rules: {dropped.count()}")
    return admitted.select("submit_id", "text")


def encode_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, label, code) for every raw polarity line."""
    lines = tables.load(spark, folder, "polarity_lines")
    label = T.polarity_label(F.col("line"))
    return lines.select("line_id", label.alias("label"), T.encode_polarity(label).alias("code"))


def correct_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """(token, correction) for every distinct word token of the reviews."""
    toks = tokenize_reviews(common.reviews(spark, folder)).filter(is_word(F.col("token")))
    return correct_words(toks, tables.load(spark, folder, "spell_words"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# text-rule jobs return; tests compare each job with its statement.

LOWER_ASCII_SQL = """
SELECT DISTINCT review_id,
       translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM review_rows
"""

KEEP_ALPHANUMERIC_SQL = r"""
SELECT DISTINCT review_id, regexp_replace(text, '[^0-9a-zA-Z \t\n\x0B\f\r]', '', 'g') AS text
FROM review_rows
"""

STRIP_HTML_SQL = r"""
SELECT DISTINCT review_id,
       regexp_replace(text, '<[^\n]*?>|&(?:[a-z0-9]+|#[0-9]{1,6}|#x[0-9a-f]{1,6});', '', 'g') AS text
FROM review_rows
"""

BLANK_PUNCTUATION_SQL = r"""
SELECT DISTINCT review_id,
       translate(text, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', repeat(' ', 32)) AS text
FROM review_rows
"""

STRIP_NUMBERS_SQL = r"""
SELECT DISTINCT review_id, regexp_replace(text, '([0-9](\.[0-9]*)?)+', '', 'g') AS text
FROM review_rows
"""

ADMIT_REVIEWS_SQL = """
SELECT submit_id, left(kept, 400) AS text
FROM (SELECT DISTINCT submit_id, regexp_replace(text, '[^ -~]', '', 'g') AS kept FROM submissions)
WHERE kept <> ''
"""

ENCODE_POLARITY_SQL = r"""
WITH lines AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS body FROM polarity_lines
), labelled AS (
  SELECT line_id,
         CASE WHEN strpos(body, ',') > 0 THEN regexp_extract(body, ',([^,]*)$', 1) END AS label
  FROM lines
)
SELECT line_id, label,
       CAST(CASE WHEN label = 'neg' THEN -1 WHEN label = 'pos' THEN 1 ELSE 0 END AS INTEGER) AS code
FROM labelled
"""
