"""Shared steps of the corpus operators: written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tonecraft.session import new_work_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts lineage: later steps survive the loss of executors, and ids that
    depend on the order of evaluation are fixed once.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
