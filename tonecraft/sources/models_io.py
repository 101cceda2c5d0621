"""Saving and loading term models and word vectors.

Models are tables: a term model is (term, term_idx, df, idf) in Parquet with
its analyzer settings in a JSON file beside it, so a later job can check it
tokenizes the same way.  Word vectors are saved as Parquet or in the plain
word-vector text format (a ``count dimension`` line, then one line per word
with its values separated by single spaces).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonecraft.operators.terms import ANALYZER

TERM_MODEL_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("term_idx", T.IntegerType()),
    T.StructField("df", T.LongType()),
    T.StructField("idf", T.DoubleType()),
])


def save_term_model(model: DataFrame, path: str, settings: dict | None = None) -> None:
    """Write the model table and its analyzer settings under ``path``."""
    spark = model.sparkSession
    model.select("term", "term_idx", "df", "idf").write.mode("overwrite").parquet(f"{path}/terms")
    text = json.dumps(settings or ANALYZER, sort_keys=True)
    spark.createDataFrame([(text,)], "settings string").write.mode("overwrite").json(
        f"{path}/settings")


def load_term_model(spark: SparkSession, path: str, expect: dict | None = None) -> DataFrame:
    """Read a saved term model; refuse it if its analyzer settings differ."""
    stored = spark.read.schema("settings string").json(f"{path}/settings").first()
    if stored is None:
        raise ValueError(f"no analyzer settings under {path}")
    wanted = expect or ANALYZER
    if json.loads(stored.settings) != json.loads(json.dumps(wanted)):
        raise ValueError(f"term model at {path} was fitted with other analyzer settings")
    return spark.read.schema(TERM_MODEL_SCHEMA).parquet(f"{path}/terms")


def save_vectors_table(vectors: DataFrame, path: str) -> None:
    """Word vectors as Parquet (word, vector array<float>)."""
    vectors.select("word", "vector").write.mode("overwrite").parquet(path)


def load_vectors_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("word", F.col("vector").cast("array<float>"))


def save_vectors_text(vectors: DataFrame, path: str) -> None:
    """Word vectors in the word-vector text format.

    Only a line feed ends a line, so all other white space inside a word
    stays.  A word that holds a line feed cannot be written and is left out.

    The header line sorts first and the body is written in word order with
    a range partitioning, so no single task has to hold every line.
    """
    vectors = vectors.filter(~F.col("word").contains("\n"))
    stats = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dim")).first()
    n, dim = int(stats.n), int(stats.dim or 0)
    body = vectors.select(
        F.lit(1).alias("_part"), F.col("word").alias("_key"),
        F.concat_ws(" ", F.col("word"),
                    F.array_join(F.transform("vector", lambda v: v.cast("string")), " ")).alias("value"))
    header = vectors.sparkSession.createDataFrame(
        [(0, "", f"{n} {dim}")], "_part int, _key string, value string")
    (header.unionByName(body).orderBy("_part", "_key").select("value")
     .write.mode("overwrite").text(path, lineSep="\n"))


def load_vectors_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse the word-vector text format; the header line is skipped."""
    lines = spark.read.text(path, lineSep="\n")
    parts = F.split(F.col("value"), " ", -1)
    body = lines.select(parts.alias("p")).filter(F.size("p") > 2)
    return body.select(
        F.element_at("p", 1).alias("word"),
        F.transform(F.slice("p", 2, F.size("p") - 1), lambda v: v.cast("float")).alias("vector"))
