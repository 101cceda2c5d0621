"""Ingest jobs: parse raw dumps, audit them, write and reread chunk files.

Raw records are parsed once, in a map-only pass that writes accepted and rejected
ones to folders of their own.  Rejected records are counted per file instead of
failing the load.  Output folders are new
paths under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tonecraft import tables
from tonecraft.functions.text import strip_html
from tonecraft.sources import blocks as B
from tonecraft.sources import csv_files as C
from tonecraft.sources import models_io as M
from tonecraft.sources import polarity as P
from tonecraft.session import new_work_path
from tonecraft.plans import common, vector_jobs
from tonecraft.operators.cleaning import CleanerFlags, clean_text

# Cleaning of converted corpora: markup goes, all else stays.
MARKUP_ONLY = CleanerFlags(stop=False, punct=False, num=False, html=True, spell=False, lower=False)


def _ingest(parsed: DataFrame, path: str, what: str) -> DataFrame:
    """Write parsed records in one pass, rejected ones apart from the rest, and read them back.

    The rejected ones are counted while they are written, and per file from their
    own folder.
    """
    seen, rejected = Observation(), F.col("reason").isNotNull()
    (parsed.observe(seen, F.count_if(rejected).alias("rejected")).withColumn("accepted", ~rejected)
     .write.partitionBy("accepted").parquet(path))
    saved = parsed.sparkSession.read.schema(StructType([*parsed.schema, StructField("accepted", BooleanType())])).parquet(path)
    B.rejected_per_file(saved.filter(~F.col("accepted"))).write.parquet(f"{path}-rejected-per-file")
    print(f"rejected {what}: {seen.get['rejected']}")
    return saved


def ingest_blocks(raw: DataFrame, path: str) -> DataFrame:
    """Parse blocks once and save them under ``path``; (block_id, file_name, score, text) of the accepted ones."""
    return _ingest(B.parsed_blocks(raw), path, "blocks").filter("accepted").select("block_id", "file_name", "score", "text")


def ingest_lines(raw: DataFrame, path: str) -> DataFrame:
    """Parse polarity lines once and save them under ``path``; (line_id, file_name, line_no, score, text) of the accepted ones."""
    return _ingest(P.parsed_lines(raw), path, "lines").filter("accepted").select("line_id", "file_name", "line_no", "score", "text")


def read_review_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """(block_id, file_name, score, text) for every well-formed block."""
    raw = tables.load(spark, folder, "review_blocks")
    return ingest_blocks(raw, new_work_path(spark, "parsed-blocks"))


def read_polarity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, file_name, line_no, score, text) for every accepted line."""
    raw = tables.load(spark, folder, "polarity_lines")
    return ingest_lines(raw, new_work_path(spark, "parsed-lines"))


def audit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file: rows, declared records, scores, texts, accepted."""
    out = (B.audit_blocks(B.parsed_blocks(tables.load(spark, folder, "review_blocks")))
           .unionByName(P.audit_lines(tables.load(spark, folder, "polarity_lines"))))
    return out.withColumn(
        "consistent",
        (F.col("n_declared") == F.col("n_scores")) & (F.col("n_scores") == F.col("n_texts")))


def write_review_chunks(spark: SparkSession, folder: str,
                        step_size: int = C.DEFAULT_STEP_SIZE) -> DataFrame:
    """Write parsed blocks as score,text CSV chunks and read them back."""
    accepted, _ = B.parse_review_blocks(tables.load(spark, folder, "review_blocks"))
    out = new_work_path(spark, "chunks") + "/csv"
    C.write_review_chunks(accepted, out, step_size)
    return C.read_reviews(spark, out)


def write_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct review rows in one folder per score; read back."""
    out = new_work_path(spark, "by-score") + "/csv"
    C.write_by_score(common.reviews(spark, folder), out)
    return C.read_by_score(spark, out)


def convert_corpus(spark: SparkSession, folder: str, step_size: int = C.DEFAULT_STEP_SIZE,
                   clean: Callable[[Column], Column] = strip_html) -> DataFrame:
    """Raw dump -> parsed reviews, cleaned (by default of markup) -> CSV chunks.

    The dump is read and parsed once.  Rejected blocks are kept apart.  The audit of
    every input file is written as a table and its totals are printed; the chunks
    are read back as the result.
    """
    parsed = _ingest(B.parsed_blocks(tables.load(spark, folder, "review_blocks")), new_work_path(spark, "parsed-blocks"), "blocks")
    path = new_work_path(spark, "audit")
    B.audit_blocks(parsed).write.parquet(path)
    numbers = ["n_rows", "n_declared", "n_scores", "n_texts", "n_accepted"]
    totals = spark.read.parquet(path).agg(*[F.sum(n).alias(n) for n in numbers]).first()
    print(f"audit of all files: {totals.asDict()}")
    out = new_work_path(spark, "corpus") + "/csv"
    C.write_review_chunks(parsed.filter("accepted").select("score", clean(F.col("text")).alias("text")), out, step_size)
    return C.read_reviews(spark, out)


def convert_polarity_corpus(spark: SparkSession, folder: str, flags: CleanerFlags = MARKUP_ONLY,
                            step_size: int = C.DEFAULT_STEP_SIZE) -> DataFrame:
    """Raw polarity files -> parsed and cleaned lines -> CSV chunks, separate for each file."""
    lines = ingest_lines(tables.load(spark, folder, "polarity_lines"), new_work_path(spark, "parsed-lines"))
    stop = common.stop_words(spark, folder, "cleaner") if flags.stop else []
    dictionary = tables.load(spark, folder, "spell_words") if flags.spell else None
    cleaned = clean_text(lines.select("line_id", "file_name", "score", "text"), stop, dictionary, flags, "line_id")
    out = new_work_path(spark, "polarity-corpus") + "/csv"
    C.write_review_chunks(cleaned, out, step_size, by=F.col("file_name"))
    return C.read_by_source(spark, out)


def term_model_io(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the TF-IDF model, save it with its settings and load it back."""
    path = new_work_path(spark, "term-model")
    M.save_term_model(common.tfidf_model(spark, folder), path)
    return M.load_term_model(spark, path)


def word_vectors_io(spark: SparkSession, folder: str) -> DataFrame:
    """Save word vectors as a table and as text; load both copies back."""
    vectors = tables.load(spark, folder, "word_vectors")
    root = new_work_path(spark, "vectors")
    M.save_vectors_table(vectors, f"{root}/table")
    M.save_vectors_text(vectors, f"{root}/text")
    return (M.load_vectors_table(spark, f"{root}/table").select(F.lit("table").alias("copy"), "*")
            .unionByName(M.load_vectors_text(spark, f"{root}/text")
                         .select(F.lit("text").alias("copy"), "*")))


def word_vectors_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Train word vectors, write them in the text format, read that back and compare each value."""
    trained = vector_jobs.fit_word_vectors(spark, folder)
    path = new_work_path(spark, "vectors-text")
    M.save_vectors_text(trained, path)
    loaded = M.load_vectors_text(spark, path).withColumnRenamed("vector", "loaded")
    return trained.withColumnRenamed("vector", "trained").join(loaded, "word", "left").select(
        "word", "trained", "loaded", F.coalesce(F.col("trained") == F.col("loaded"), F.lit(False)).alias("same"))
