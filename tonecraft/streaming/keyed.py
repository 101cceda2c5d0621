"""Tables for micro-batches that look up or change a few keys at a time.

``KeyedTable`` holds rows in hash parts of bounded size.  A lookup reads only the
parts in which its keys lie, so its cost follows the number of keys.

``StateLog`` keeps the last state of each key.  A batch writes the rows that it
changed and nothing else.  Every so often the log is merged into a snapshot, from
which states that are long without a change are left out, so a lookup reads the
last snapshot's parts and a few small batches.  Files are named by batch and only
those of earlier batches are read: a batch that is run again after a failure finds
and writes the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.operators.lookup import broadcast_if_small

ROWS_PER_PART = 100_000
MOST_PARTS = 10_000
# Batches between two snapshots of a state log.
SNAPSHOT_EVERY = 32


class KeyedTable:
    """Rows of ``schema`` (DDL) under ``path``, in parts by a hash of ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str) -> None:
        self.spark, self.path, self.key, self.schema = spark, path, key, schema

    def _part(self, parts: Column | int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")

    def write(self, rows: DataFrame, rows_per_part: int = ROWS_PER_PART) -> KeyedTable:
        """Write the table; ``rows`` is read twice, so it should be a saved one."""
        parts = min(MOST_PARTS, max(1, -(-rows.count() // rows_per_part)))
        (rows.withColumn("parts", F.lit(parts)).withColumn("part", self._part(parts)).repartition(parts, "part")
         .write.mode("overwrite").partitionBy("parts", "part").parquet(self.path))
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, parts int, part int").parquet(self.path)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is among the distinct ``keys``."""
        rows = self.read()
        parts = rows.select("parts").first()
        if parts and parts[0] > 1:
            found = [r[0] for r in keys.select(self._part(parts[0])).distinct().collect()]
            rows = rows.filter(F.col("part").isin(found))
        return rows.drop("parts", "part").join(broadcast_if_small(keys.select(self.key)), self.key, "left_semi")


class StateLog:
    """The last row of each key over the batches so far, as rows of ``schema`` (DDL).

    The schema holds ``key`` and a timestamp ``last_ts``; states whose ``last_ts`` is
    older than ``lifetime`` before the newest one end with the next snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, lifetime: str,
                 snapshot_every: int = SNAPSHOT_EVERY) -> None:
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        self.lifetime, self.snapshot_every = lifetime, snapshot_every

    def _snapshot(self, batch_id: int) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/snapshots/{batch_id}", self.key, f"{self.schema}, batch_id long")

    def _changes(self, first: int, end: int) -> DataFrame:
        paths = [f"{self.path}/changes/{i}" for i in range(first, end)]
        schema = f"{self.schema}, batch_id long"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        row = F.struct(*[c for c in rows.columns if c != self.key])
        return rows.groupBy(self.key).agg(F.max_by(row, "batch_id").alias("row")).select(self.key, "row.*")

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """The state of the distinct ``keys`` as the batches before ``batch_id`` left it."""
        first = batch_id // self.snapshot_every * self.snapshot_every
        rows = self._changes(first, batch_id).join(broadcast_if_small(keys.select(self.key)), self.key, "left_semi")
        if first:
            rows = rows.unionByName(self._snapshot(first - 1).rows_of(keys))
        return self._latest(rows).drop("batch_id")

    def write(self, batch_id: int, changed: DataFrame) -> None:
        """Record the new state of the keys that the batch changed, one row for each."""
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.path}/changes/{batch_id}")
        if (batch_id + 1) % self.snapshot_every == 0:
            self._write_snapshot(batch_id)

    def _write_snapshot(self, batch_id: int) -> None:
        first = batch_id + 1 - self.snapshot_every
        rows = self._changes(first, batch_id + 1)
        if first:
            rows = rows.unionByName(self._snapshot(first - 1).read().drop("parts", "part"))
        latest = self._latest(rows).select(*rows.columns).checkpoint(eager=True)
        newest = F.lit(latest.agg(F.max("last_ts")).first()[0]).cast("timestamp")
        self._snapshot(batch_id).write(latest.filter(F.col("last_ts") >= newest - F.expr(self.lifetime)))
