"""Prepare a corpus for language-model training, stage by stage.

Each stage takes all rows that the one before kept.  ``run`` writes its result
as Parquet and reads it back for the next, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``:

1. ``language``: documents whose language is not certain go.
2. ``exact_duplicates``: of identical texts one document stays.
3. ``near_duplicates``: of similar texts one document stays.
4. ``benchmark_leaks``: documents that quote benchmark items go.
5. ``tokens``: the token ids of each document, and the text that they decode to.

Null and empty texts go in the first stage.  Every stage accepts empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonecraft.llm import bpe, decontamination, exact_dedup, language, near_dedup
from tonecraft.llm.tables import materialize
from tonecraft.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.drop_rejected(docs, language.document_evidence(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.keep_distinct(docs, exact_dedup.new_index(spark))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.remove_leaks(docs, load(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tokenizer = bpe.read_tokenizer(bpe.default_tokenizer())
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", keep_distinct_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
