"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest.  A new batch is reduced to its distinct digests first, so a text that
makes up a third of the batch is one row before anything is joined.  Those
digests meet the index in a sort-merge anti-join that reads the index in its
stored order, and the unseen ones are appended.

Texts are equal when they are identical after lower-casing A-Z.  A null text
counts as empty.  Of equal texts in a batch the row with the largest doc_id
stays (a null doc_id is the smallest; of rows equal in both, one stays); texts
that the index already holds stay nowhere in the batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.functions.text import lower_ascii
from tonecraft.llm.tables import materialize
from tonecraft.session import new_work_path
from tonecraft.tables import load

# Buckets of a new index.  A bucket is read by one task, so this also sets how
# far the index can grow: 512 buckets of 5 GB hold some 30 billion digests.
INDEX_BUCKETS = 512


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the lower-cased text."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


class DigestIndex:
    """A saved set of ``(digest, doc_id)`` rows, bucketed and sorted by digest.

    The folder is all there is to keep: the files and the number of their buckets
    lie in it, so a later session finds the index there, whatever its catalog holds.
    The catalog has a table over the files only while a batch is worked on.
    ``buckets`` counts for a new index; one that exists keeps its own number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = INDEX_BUCKETS) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.buckets = self._saved_buckets() or buckets
        self.table = f"text_digests_{uuid.uuid4().hex[:12]}"

    def _saved_buckets(self) -> int | None:
        try:
            return self.spark.read.parquet(f"{self.path}/layout").first().buckets
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def open(self, doc_id_type: str) -> None:
        """Register the files, which may be none yet, as a bucketed table."""
        if self._saved_buckets() is None:
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.parquet(f"{self.path}/layout")
        location = f"{self.path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {self.table} (digest STRING, doc_id {doc_id_type}) USING parquet "
                       f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def close(self) -> None:
        """Take the table out of the catalog.  The files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """The rows of ``digests`` whose digest the index lacks."""
        return digests.join(self.spark.table(self.table).select("digest").hint("merge"), "digest", "left_anti")

    def append(self, digests: DataFrame) -> None:
        """Add distinct digests that ``unseen`` returned."""
        digests.select("digest", "doc_id").repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and index its text.

    Returns doc_id, keep_id (the row of the batch that stands for the text),
    group_size (rows of the batch with the text), kept and text_sha256.  For a
    text that the index held before, keep_id and group_size are null and kept
    is false.  Other columns of ``docs`` are ignored.
    """
    rows = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                                   F.monotonically_increasing_id().alias("row")), "digests")
    # Written before it meets the index: the optimizer would else move the
    # anti-join below the grouping, where copies are still rows of their own.
    groups = materialize(rows.groupBy(F.col("text_sha256").alias("digest")).agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")), "digest-groups")
    index.open(docs.schema["doc_id"].dataType.simpleString())
    try:
        new = materialize(index.unseen(groups).select(
            "digest", F.col("last.doc_id").alias("doc_id"), F.col("last.row").alias("last_row"), "group_size"),
            "new-digests")
        index.append(new)
    finally:
        index.close()
    # Both sides are read from tables, so adaptive execution can split the
    # partition of a text that very many rows share.
    return rows.join(new.withColumnRenamed("doc_id", "keep_id"), F.col("text_sha256") == F.col("digest"), "left").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("row") == F.col("last_row"), F.lit(False)).alias("kept"), "text_sha256")


def keep_distinct(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    The text is shuffled by digest and doc_id together, so copies of one text
    spread over all tasks.
    """
    kept = deduplicate(docs, index).filter("kept").select(
        F.col("doc_id").alias("kept_doc_id"), F.col("text_sha256").alias("kept_digest"))
    digest = f"digest_{uuid.uuid4().hex[:8]}"
    return (docs.withColumn(digest, text_digest(F.col("text")))
            .join(kept, F.col(digest).eqNullSafe(F.col("kept_digest"))
                  & F.col("doc_id").eqNullSafe(F.col("kept_doc_id")), "left_semi")
            .dropDuplicates([digest, "doc_id"]).drop(digest))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared work folder, with a bucket per shuffle partition."""
    return DigestIndex(spark, new_work_path(spark, "text-digests"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: which document keeps its text, and how many share it."""
    return deduplicate(load(spark, folder, "documents"), new_index(spark))


EXACT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
