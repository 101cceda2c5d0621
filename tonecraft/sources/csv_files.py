"""Review CSV files: chunk writers and readers with a declared schema.

Writers produce valid CSV that reads back without loss: quotes, commas,
backslashes, line breaks and edge spaces survive, and a null text (an
unquoted empty field) stays distinct from an empty one (``""``).  Reading
texts with line breaks needs ``multiLine``, which reads each file in one
task; chunk files are capped in rows, so that task stays bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.functions.text import latin1_to_cp1252

REVIEW_SCHEMA = "score int, text string"
BINARY_SCHEMA = "y int, text string"
DEFAULT_STEP_SIZE = 100_000

# What the parser returns inside a reader for an unquoted empty field, so that
# it differs from a quoted one.  It is never written to a file.
_NULL_MARK = "\u0000null\u0000"

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _writer_options(escape: str) -> dict:
    opts = {"header": "true", "quote": '"', "escape": escape, "nullValue": "", "emptyValue": '""',
            **_KEEP_SPACES}
    if escape == "\\":
        opts["charToEscapeQuoteEscaping"] = "\\"
    return opts


def _reader_options(escape: str) -> dict:
    opts = {"header": "true", "multiLine": "true", "quote": '"', "escape": escape,
            "nullValue": _NULL_MARK, "mode": "PERMISSIVE", **_KEEP_SPACES}
    if escape == "\\":
        opts["charToEscapeQuoteEscaping"] = "\\"
    return opts


def write_review_chunks(reviews: DataFrame, path: str, step_size: int = DEFAULT_STEP_SIZE,
                        escape: str = '"', by: Column | None = None, folder_name: str = "source") -> None:
    """Write (score, text) as CSV files of at most ``step_size`` rows each.

    With ``by``, each of its values gets a folder of its own, named
    ``folder_name=value``; nulls do too.
    """
    rows = reviews.select("score", "text", *([] if by is None else [by.alias(folder_name)]))
    writer = (rows.write.mode("errorifexists")
              .options(**_writer_options(escape)).option("maxRecordsPerFile", step_size))
    (writer if by is None else writer.partitionBy(folder_name)).csv(path)


def read_reviews(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Scan review CSV files (header ``score,text``) with the declared schema.

    ``path`` may be one file or a folder; every file directly in the folder
    is read.  Header lines never appear as rows.
    """
    return spark.read.schema(REVIEW_SCHEMA).options(**_reader_options(escape)).csv(path)


def write_by_score(reviews: DataFrame, path: str, escape: str = '"',
                   step_size: int = DEFAULT_STEP_SIZE) -> None:
    """One output folder per score value (nulls in a folder of their own).

    The files hold ``score,text`` like all chunk files, at most ``step_size``
    rows each; the folders are named by the column ``stars``.
    """
    write_review_chunks(reviews, path, step_size, escape, F.col("score"), "stars")


def read_by_score(spark: SparkSession, path: str, score: int | None = None,
                  escape: str = '"') -> DataFrame:
    """Read the per-score folders; a given ``score`` prunes to its folder."""
    df = spark.read.schema(REVIEW_SCHEMA + ", stars int").options(**_reader_options(escape)).csv(path)
    if score is not None:
        df = df.filter(F.col("stars") == score)
    return df.select("score", "text")


def read_by_source(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Read folders written by source file: (file_name, score, text)."""
    df = spark.read.schema(REVIEW_SCHEMA + ", source string").options(**_reader_options(escape)).csv(path)
    return df.select(F.col("source").alias("file_name"), "score", "text")


def read_binary_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a cp1252 binary-label CSV, replacing its header by position with (y, text).

    Texts are quoted with inner quotes doubled and backslashes are literal.
    The file has no line breaks inside fields, so it is read line by line
    and splits across tasks.  The bytes are read as ISO-8859-1 and the
    Windows-1252 range is translated after parsing.
    """
    df = (spark.read.schema(BINARY_SCHEMA)
          .options(header="true", quote='"', escape='"', encoding="ISO-8859-1",
                   nullValue=_NULL_MARK, enforceSchema="true", **_KEEP_SPACES)
          .csv(path))
    return df.select("y", latin1_to_cp1252(F.col("text")).alias("text"))
