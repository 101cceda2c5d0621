"""Values inside column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def item_counts(rows: DataFrame, items: str, item: str, count: str, *keep: str) -> DataFrame:
    """(keep..., item, count): how often each item of the array column ``items`` stands in its row.

    Equal items are counted within their row, so the memory this takes follows the
    longest row and not the number of rows that a task reads.
    """
    ordered = rows.select(*keep, F.sort_array(items).alias("_ordered"))
    value = lambda place: F.get("_ordered", place - 1)
    ends = F.filter(F.sequence(F.lit(1), F.size("_ordered")), lambda i: ~value(i).eqNullSafe(value(i + 1)))
    ended = ordered.withColumn("_ends", F.when(F.size("_ordered") > 0, ends))
    entry = lambda end, i: F.struct(value(end).alias(item), (end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).cast("long").alias(count))
    # A plain explode would first filter by the number of entries and so find them twice.
    found = ended.select(*keep, F.explode_outer(F.transform("_ends", entry)).alias("_entry"))
    return found.select(*keep, f"_entry.{item}", f"_entry.{count}").filter(F.col(item).isNotNull())
