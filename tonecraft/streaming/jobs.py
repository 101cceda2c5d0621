"""Structured Streaming versions of the interactive analysis and slider jobs.

* ``run_stream_analysis`` analyzes submissions as they arrive.  Each
  micro-batch is analyzed with the static models and written to its own
  folder named by batch id with overwrite, so a retried batch replaces its
  own output and never duplicates it.  Analyses are per review and
  deterministic, so a submission delivered twice yields identical rows; the
  reader keeps one per submit_id.  Nothing is dropped for lateness.
* ``run_stream_adjustments`` applies slider moves against the analysis
  table.  Bucket and text depend only on the move's target, so every move
  gives its row however late it comes.  The only state is the last applied
  bucket and the latest event time of each submission, in a log to which a batch
  adds the submissions that it moved.  A batch reads the analyses and states of
  those submissions only, so its cost follows its moves and not the history.

Both checkpoint their progress in the folder given (on shared storage), so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.plans import analysis as A
from tonecraft.plans.text_jobs import admitted_submissions
from tonecraft.session import checkpoint_root, new_work_path
from tonecraft.streaming.keyed import SNAPSHOT_EVERY, KeyedTable, StateLog

SUBMISSION_SCHEMA = "submit_id bigint, session_id bigint, ts timestamp, text string"
MOVE_SCHEMA = "move_id bigint, submit_id bigint, ts timestamp, target double"
ADJUSTMENT_SCHEMA = ("move_id bigint, submit_id bigint, ts timestamp, bucket int, "
                     "moved int, text string")
STATE_SCHEMA = "submit_id bigint, bucket int, last_ts timestamp"
# How long a submission's state outlives its latest move, in event time.  A move
# that comes later still gives its row; it counts from the home bucket.
STATE_LIFETIME = "INTERVAL 30 DAYS"
# Bytes of new files that one micro-batch takes.  A batch has a fixed cost of its own,
# so files are taken together up to this size instead of one by one.
BATCH_BYTES = 128 << 20


def _table_files(folder: str, name: str) -> str:
    """Glob of a table's files in a landing folder: ``name.parquet`` and any
    later ``name*.parquet`` file; a file stream picks up each new one once."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def run_stream_analysis(spark: SparkSession, folder: str, output: str, checkpoint: str,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Analyze the submissions stream until the available input is processed."""
    models = A.load_models(spark, folder)
    source = (spark.readStream.schema(SUBMISSION_SCHEMA)
              .option("maxBytesPerTrigger", max_bytes_per_trigger)
              .parquet(_table_files(folder, "submissions")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        admitted, dropped = admitted_submissions(batch)
        docs = admitted.select(A.ID, "text")
        A.analyze(docs, models).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        n = dropped.count()
        (spark.createDataFrame([(batch_id, n)], "batch_id long, n_dropped long")
         .write.mode("overwrite").parquet(f"{output}_dropped/batch_id={batch_id}"))

    query = (source.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_analysis(spark: SparkSession, output: str) -> DataFrame:
    """The analyses written so far, one row per submit_id."""
    return spark.read.parquet(output).drop("batch_id").dropDuplicates([A.ID])


def save_analyses(analyses: DataFrame) -> KeyedTable:
    """The analyses that can be moved, stored so that a batch reads only those it needs."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in analyses.schema)
    spark = analyses.sparkSession
    return KeyedTable(spark, new_work_path(spark, "keyed-analyses"), A.ID, schema).write(analyses.filter("status = 'ok'"))


def run_stream_adjustments(spark: SparkSession, folder: str, analyses: KeyedTable, output: str,
                           checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES,
                           snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Apply the slider-move stream to analyzed submissions (see ``save_analyses``).

    Output and state of a micro-batch depend on the batches before it alone, so
    a retried batch repeats them exactly.
    """
    moves = (spark.readStream.schema(MOVE_SCHEMA)
             .option("maxBytesPerTrigger", max_bytes_per_trigger)
             .parquet(_table_files(folder, "slider_moves"))
             .filter(F.col("target").isNotNull()))
    state = StateLog(spark, f"{output}_state", A.ID, STATE_SCHEMA, STATE_LIFETIME, snapshot_every)
    checkpoint_root(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = tables.distinct_moves(batch).checkpoint(eager=True)
        moved = own.select(A.ID).distinct()
        analyzed = analyses.rows_of(moved)
        applied = A.located_moves(own, analyzed).checkpoint(eager=True)
        before = state.before(batch_id, moved).select(A.ID, F.col("bucket").alias("last_bucket"), F.col("last_ts").alias("known_ts"))
        steps = applied.join(before, A.ID, "left").withColumn("before", F.coalesce("last_bucket", "home"))
        out = A.rewritten(A.with_previous_bucket(steps, "before"), analyzed).select(
            "move_id", A.ID, "ts", "bucket", "moved", "text")
        out.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        latest = applied.groupBy(A.ID).agg(
            F.max_by("bucket", F.struct("ts", "move_id")).alias("bucket"), F.max("ts").alias("last_ts"))
        state.write(batch_id, latest.join(before, A.ID, "left").select(
            A.ID, "bucket", F.greatest("last_ts", "known_ts").alias("last_ts")))

    query = (moves.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_adjustments(spark: SparkSession, output: str) -> DataFrame:
    """The adjustments written so far, one row per move_id."""
    return (spark.read.schema(ADJUSTMENT_SCHEMA + ", batch_id long").parquet(output)
            .drop("batch_id").dropDuplicates(["move_id"]))


def stream_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis stream over the submissions table and read its result."""
    root = new_work_path(spark, "stream-analysis")
    run_stream_analysis(spark, folder, f"{root}/out", f"{root}/checkpoint")
    return read_stream_analysis(spark, f"{root}/out")


def stream_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Run the slider stream against the analysis table and read its result."""
    root = new_work_path(spark, "stream-adjustments")
    analyses = save_analyses(A.analyze_submissions(spark, folder))
    run_stream_adjustments(spark, folder, analyses, f"{root}/out", f"{root}/checkpoint")
    return read_stream_adjustments(spark, f"{root}/out")
