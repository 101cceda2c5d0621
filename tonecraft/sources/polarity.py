"""Raw binary-polarity files: one ``"text",label`` CSV line per row.

A line is accepted when it is a quote, at least two characters, the last
``",`` of the line and a label starting with lower-case ``pos`` or ``neg``.
Doubled quotes in the text become one quote.  Each line is parsed on its own;
rejected lines go to a quarantine table instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ends the text, where it comes last in a line.
_TEXT_END = '",'


def _body(df: DataFrame) -> DataFrame:
    line = F.col("line")
    return df.withColumn("_body", F.when(line.endswith("\r"), F.left(line, F.char_length(line) - 1)).otherwise(line))


def _label(body: Column) -> Column:
    return F.substring_index(body, _TEXT_END, -1)


def _text_length(body: Column) -> Column:
    """The characters between the first quote and the last end of a text; negative without such an end."""
    return F.char_length(body) - F.char_length(_label(body)) - 3


def _accepted(body: Column) -> Column:
    """True when the text has two or more characters and the label starts with pos or neg."""
    label = _label(body)
    return body.startswith('"') & (_text_length(body) >= 2) & (label.startswith("pos") | label.startswith("neg"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its score -1/+1 and text if it is accepted, else with the line and the reason why not."""
    body = _body(lines).withColumn("_ok", _accepted(F.col("_body")))
    text = F.substring(F.col("_body"), F.lit(2), _text_length(F.col("_body")))
    reason = (F.when(F.col("_ok"), F.lit(None).cast("string"))
              .when(F.col("_body") == "", F.lit("empty"))
              .when(~F.col("_body").startswith('"'), F.lit("unquoted"))
              .when(~F.col("_body").contains(_TEXT_END), F.lit("no_label"))
              .otherwise(F.lit("bad_label_or_short_text")))
    return body.select(
        "line_id", "file_name", "line_no", F.when(~F.col("_ok"), F.col("line")).alias("line"), reason.alias("reason"),
        F.when(F.col("_ok"), F.when(_label(F.col("_body")).startswith("pos"), F.lit(1)).otherwise(F.lit(-1))).alias("score"),
        F.when(F.col("_ok"), F.replace(text, F.lit('""'), F.lit('"'))).alias("text"))


def parse_polarity_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into accepted (score -1/+1, text) rows and rejected ones."""
    parsed = parsed_lines(lines)
    return (parsed.filter("reason IS NULL").select("line_id", "file_name", "line_no", "score", "text"),
            parsed.filter("reason IS NOT NULL").select("line_id", "file_name", "line_no", "line", "reason"))


def audit_lines(lines: DataFrame) -> DataFrame:
    """Per file: rows, non-blank lines and accepted lines."""
    body = _body(lines).withColumn("_ok", _accepted(F.col("_body")))
    return (body.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_body") != "").alias("n_declared"),
        F.count_if("_ok").alias("n_scores"),
        F.count_if("_ok").alias("n_texts"),
        F.count_if("_ok").alias("n_accepted"))
        .select(F.lit("lines").alias("source"), "*"))


# Reference SQL (DuckDB) for the accepted lines: the text runs from the first
# quote to the last '",' of the line and the label after it must start with
# lower-case pos or neg.
PARSED_POLARITY_LINES_SQL = r"""
WITH lines AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM polarity_lines
), split AS (
  SELECT line_id, file_name, line_no,
         regexp_extract(body, '(?s)^"(.*)",(.*)$', 1) AS raw_text,
         regexp_extract(body, '(?s)^"(.*)",(.*)$', 2) AS label
  FROM lines WHERE regexp_matches(body, '(?s)^"(.*)",(.*)$')
)
SELECT line_id, file_name, line_no,
       CAST(CASE WHEN starts_with(label, 'pos') THEN 1 ELSE -1 END AS INTEGER) AS score,
       replace(raw_text, '""', '"') AS text
FROM split
WHERE length(raw_text) >= 2 AND (starts_with(label, 'pos') OR starts_with(label, 'neg'))
"""
