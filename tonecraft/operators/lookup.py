"""Size-checked broadcasting of word lists and model tables.

Lexicons, stop lists, tag tables, dictionaries and term models are small
next to the corpus, but their size is data, not a promise.  These helpers
measure a table before it is broadcast or inlined into an expression and
fall back to a shuffle join (with adaptive skew handling) when it is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes of its values, that is broadcast to every task.
BROADCAST_BYTES = 256 << 20
# Largest list, in entries, inlined as a literal into an expression.
INLINE_ROWS = 1_000_000


def _row_bytes(df: DataFrame) -> Column:
    """The bytes that the values of one row take."""
    total = F.lit(0).cast("long")
    for field in df.schema.fields:
        column, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
        if kind in ("string", "binary"):
            size = F.octet_length(column)
        elif kind.startswith("array"):
            size = F.size(column) * (4 if kind in ("array<float>", "array<int>") else 16)
        else:
            size = F.lit(8)
        total = total + F.coalesce(size, F.lit(0)) + 8
    return total


def value_bytes(df: DataFrame) -> int:
    """The bytes that all values of ``df`` take."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its values take at most ``max_bytes``.

    Larger tables are returned as they are, so the join shuffles both sides
    and adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if value_bytes(df) <= max_bytes else df


def collect_small(df: DataFrame, column: str, max_rows: int = INLINE_ROWS) -> list:
    """Values of ``column`` as a sorted Python list, refusing large tables.

    Used for word lists that become part of an expression (a stop-word
    pattern); such a list must stay small for the expression to stay small.
    """
    rows = df.select(column).distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"list in column {column!r} has more than {max_rows} entries")
    return sorted(r[0] for r in rows if r[0] is not None)


def string_array(values: list[str]) -> Column:
    """A literal array<string> column."""
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])
