"""Streaming jobs against their batch counterparts, and restarts."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.plans import analysis as A
from tonecraft.streaming import jobs as S
from tonecraft.streaming.keyed import KeyedTable, StateLog


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_analysis_equals_batch_and_survives_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="stream-analysis-")
    out, ckpt = f"{root}/out", f"{root}/checkpoint"
    S.run_stream_analysis(spark, folder, out, ckpt)
    first = S.read_stream_analysis(spark, out)
    # A restart on the same checkpoint finds no new input and changes nothing.
    S.run_stream_analysis(spark, folder, out, ckpt)
    again = S.read_stream_analysis(spark, out)
    cols = ["submit_id", "text", "label", "status", "home"]
    batch = A.analyze_submissions(spark, folder)
    assert _rows(first, cols) == _rows(again, cols) == _rows(batch, cols)
    assert spark.read.parquet(out).count() == first.count()


def test_stream_adjustments_equal_the_replay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    streamed = S.stream_adjustments(spark, folder)
    replayed = A.replay_adjustments(spark, folder)
    cols = ["move_id", "submit_id", "ts", "bucket", "text"]
    assert _rows(streamed, cols) == _rows(replayed, cols)
    assert streamed.groupBy("move_id").count().filter(F.col("count") > 1).count() == 0


def test_late_moves_in_later_files_are_kept(spark, data_dir):
    """Moves months apart, some of them in a later file than newer moves, with a stop between the files."""
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="late-moves-")
    analyses = A.analyze_submissions(spark, folder)
    moves = spark.read.parquet(f"{folder}/slider_moves.parquet").toPandas()
    moves["ts"] = moves["ts"].dt.tz_localize(None) + pd.to_timedelta((moves["move_id"] % 3) * 60, "D")
    table = spark.createDataFrame(moves, S.MOVE_SCHEMA).withColumn(
        "target", F.when(~F.isnan("target"), F.col("target")))  # pandas turned nulls into NaN

    def add_file(i):
        part = table.filter(F.pmod("move_id", F.lit(3)) == [2, 0, 1][i]).toPandas()
        part["ts"] = part["ts"].dt.tz_localize(None).astype("datetime64[us]")
        part.to_parquet(f"{root}/slider_moves-{i}.parquet", index=False)

    saved = S.save_analyses(analyses)
    for files in ([0, 1], [2]):
        for i in files:
            add_file(i)
        S.run_stream_adjustments(spark, root, saved, f"{root}/out", f"{root}/checkpoint", max_bytes_per_trigger=1, snapshot_every=2)
    streamed = S.read_stream_adjustments(spark, f"{root}/out")
    located = A.located_moves(tables.distinct_moves(table).filter(F.col("target").isNotNull()), analyses)
    replayed = A.rewritten(A.with_previous_bucket(located), analyses)
    cols = ["move_id", "submit_id", "ts", "bucket", "text"]
    assert streamed.count() > 0
    assert _rows(streamed, cols) == _rows(replayed, cols)


def test_small_files_are_taken_in_one_batch_and_large_ones_apart(spark, data_dir, tmp_path):
    submissions = spark.read.parquet(os.path.join(data_dir, "sf0.001", "submissions.parquet")).toPandas()
    for name in os.listdir(os.path.join(data_dir, "sf0.001")):
        if name != "submissions.parquet":
            os.symlink(os.path.join(data_dir, "sf0.001", name), tmp_path / name)
    for i in range(3):
        part = submissions.iloc[i::3].assign(ts=lambda p: p["ts"].dt.tz_localize(None).astype("datetime64[us]"))
        part.to_parquet(tmp_path / f"submissions-{i}.parquet", index=False)
    whole, single = str(tmp_path / "whole"), str(tmp_path / "single")
    S.run_stream_analysis(spark, str(tmp_path), whole, f"{whole}-checkpoint")
    S.run_stream_analysis(spark, str(tmp_path), single, f"{single}-checkpoint", max_bytes_per_trigger=1)
    assert [sum(n.startswith("batch_id=") for n in os.listdir(path)) for path in (whole, single)] == [1, 3]
    cols = ["submit_id", "text", "label", "status", "home"]
    assert _rows(S.read_stream_analysis(spark, whole), cols) == _rows(S.read_stream_analysis(spark, single), cols)


def test_a_lookup_reads_only_the_parts_of_its_keys(spark, tmp_path):
    rows = spark.range(1000).withColumnRenamed("id", "submit_id").withColumn("text", F.col("submit_id").cast("string"))
    table = KeyedTable(spark, str(tmp_path / "table"), "submit_id", "submit_id long, text string").write(rows, rows_per_part=50)
    keys = spark.createDataFrame([(3,), (77,), (5000,)], "submit_id long")
    found = table.rows_of(keys)
    assert sorted(tuple(r) for r in found.collect()) == [(3, "3"), (77, "77")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "part" in plan and len(table.read().inputFiles()) == 20
    read = {r[0] for r in found.select(F.input_file_name()).distinct().collect()}
    assert len(read) <= 2
    none = KeyedTable(spark, str(tmp_path / "none"), "submit_id", "submit_id long, text string").write(rows.limit(0))
    assert none.rows_of(keys).count() == 0


def test_a_state_log_writes_changes_only_and_forgets_old_states(spark, tmp_path):
    schema = "submit_id long, bucket int, last_ts timestamp"
    log = StateLog(spark, str(tmp_path / "state"), "submit_id", schema, "INTERVAL 30 DAYS", snapshot_every=3)
    day = lambda d: (pd.Timestamp("2025-01-01") + pd.Timedelta(days=d)).to_pydatetime()
    batches = [[(1, 5, 0), (2, 6, 0)], [(1, 7, 1)], [(3, 1, 40)], [(2, 2, 41)], [(3, 3, 42)], [], [(4, 4, 43)]]
    keys = spark.createDataFrame([(i,) for i in range(1, 5)], "submit_id long")
    seen = []
    for n, rows in enumerate(batches):
        seen.append(sorted((r.submit_id, r.bucket) for r in log.before(n, keys).collect()))
        log.write(n, spark.createDataFrame([(i, b, day(d)) for i, b, d in rows], schema))
        assert spark.read.parquet(str(tmp_path / "state" / "changes" / str(n))).count() == len(rows)
    assert seen == [[], [(1, 5), (2, 6)], [(1, 7), (2, 6)], [(3, 1)], [(2, 2), (3, 1)], [(2, 2), (3, 3)], [(2, 2), (3, 3)]]
    assert sorted((r.submit_id, r.bucket) for r in log.before(4, keys).collect()) == seen[4]  # a batch that is run again
