"""Exact positions, seeded shuffles and class-balanced samples.

DataFrames have no row order, so every positional operator takes explicit
order columns, and randomness is a seeded hash of the row id: the same seed
gives the same draw on any cluster and any partitioning.

Exact positions are computed without funnelling rows through one task.  The
rows are range-partitioned and sorted on (group, order) columns, numbered
inside each partition, and written once to the checkpoint folder so that the
numbering is stable.  A small table of per-partition counts then gives each
partition its starting offset.  A class that holds a third of all rows is
split over many range partitions like any other key range, so no class is
ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.session import checkpoint_root

DEFAULT_SEED = 123
STARS = (1, 2, 3, 4, 5)

# Top-k by a window is planned with a per-task limit before the shuffle
# (WindowGroupLimit) for k up to Spark's default threshold of 1,000; larger k
# use exact positions instead.
SMALL_K = 1_000

_LOCAL_BITS = 33


def seeded_key(seed: int, *parts: Column | str) -> Column:
    """A reproducible pseudo-random long: 60 bits of md5(seed:part:part...)."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), (F.col(p) if isinstance(p, str) else p).cast("string")]
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def dense_positions(df: DataFrame, order_cols: list[str], group_cols: list[str] = (),
                    out_col: str = "seq") -> DataFrame:
    """Add ``out_col``, the 0-based position of each row within its group.

    ``order_cols`` must order the rows of a group totally (end with a unique
    column), otherwise equal rows could swap places between runs.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    checkpoint_root(df.sparkSession)
    keys = group_cols + order_cols
    numbered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    pid = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(pid.alias("_pid"), *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *[F.col(g).alias(f"_g_{g}") for g in group_cols], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cond = [pid == F.col("_pid")] + [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group_cols]
    joined = numbered.join(broadcast_if_small(offsets), cond)
    seq = (F.col("_off") + local - F.col("_first")).cast("long")
    return joined.select(*df.columns, seq.alias(out_col))


def shuffle_rows(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED,
                 out_col: str = "seq") -> DataFrame:
    """A seeded random permutation of all rows as positions 0..n-1."""
    keyed = df.withColumn("_key", seeded_key(seed, id_col))
    return dense_positions(keyed, ["_key", id_col], out_col=out_col).drop("_key")


def first_rows(df: DataFrame, order_cols: list[str], n: int | None) -> DataFrame:
    """The first ``n`` rows in order; None means all, negative means none."""
    if n is None:
        return df
    if n <= 0:
        return df.limit(0)
    if n <= SMALL_K:
        return df.orderBy(*order_cols).limit(n)
    return dense_positions(df, order_cols, out_col="_pos").filter(F.col("_pos") < n).drop("_pos")


def top_per_group(df: DataFrame, group_col: str, order_cols: list[str], k: int,
                  rank_col: str = "_rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (unique order).

    Small k use a row_number window, which Spark limits per task before the
    shuffle; large k use exact positions.
    """
    if k <= SMALL_K:
        w = Window.partitionBy(group_col).orderBy(*order_cols)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    ranked = dense_positions(df, order_cols, [group_col], out_col=rank_col)
    return ranked.filter(F.col(rank_col) < k).withColumn(rank_col, F.col(rank_col) + 1)


def sample_per_class(df: DataFrame, id_col: str, label_col: str, per_class: int | None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``per_class`` seeded-random rows of each label."""
    if per_class is None:
        return df
    if per_class <= 0:
        return df.limit(0)
    keyed = df.withColumn("_key", seeded_key(seed, id_col))
    return top_per_group(keyed, label_col, ["_key", id_col], per_class).drop("_key", "_rank")


def class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    """(label, n) for each label present."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))


def trim_to_minority(df: DataFrame, id_col: str, label_col: str,
                     classes: tuple = STARS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The same number of seeded-random rows from every class.

    The size is the smallest count among ``classes`` in this input, 0 when
    one is absent.
    """
    rows = df.filter(F.col(label_col).isin(*classes))
    sizes = {r[0]: r[1] for r in class_sizes(rows, label_col).collect()}
    m = min(sizes.get(c, 0) for c in classes)
    return sample_per_class(rows, id_col, label_col, m, seed)


def resample_classes(df: DataFrame, id_col: str, label_col: str, size: int,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``size`` rows per class, numbered ``draw`` 0..size-1.

    A class of exactly ``size`` rows gives each row once, in seeded order.
    Any other class gives ``size`` independent draws with replacement: draw
    d of class c takes the row at seeded position hash(seed, c, d) mod n(c).
    The draws are an equi-join of a generated (class, draw) table with the
    classes' exact seeded positions, so no class is materialized in one task.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    spark = df.sparkSession
    keyed = df.withColumn("_key", seeded_key(seed, id_col))
    ranked = dense_positions(keyed, ["_key", id_col], [label_col], out_col="_idx").drop("_key")
    sizes = (class_sizes(df, label_col).withColumnRenamed("n", "_n")
             .withColumn("_c", (F.row_number().over(Window.orderBy(label_col)) - 1).cast("long")))
    n_classes = sizes.count()
    # One generated row per (class, draw), spread over tasks by spark.range.
    slots = spark.range(n_classes * size).select(
        (F.col("id") / F.lit(size)).cast("long").alias("_c"), F.pmod("id", F.lit(size)).alias("draw"))
    draws = slots.join(broadcast_if_small(sizes), "_c")
    pick = F.when(F.col("_n") == size, F.col("draw")).otherwise(
        F.pmod(seeded_key(seed, F.col(label_col), F.col("draw")), F.col("_n")))
    draws = draws.select(label_col, "draw", pick.alias("_idx"))
    return draws.join(ranked, [label_col, "_idx"]).drop("_idx")


def split_by_position(df: DataFrame, order_cols: list[str], ratio: float = 0.75,
                      part_col: str = "part") -> DataFrame:
    """``train`` for the first floor(n * ratio) rows in order, ``test`` after."""
    n = df.count()
    cut = int(n * ratio)
    pos = dense_positions(df, order_cols, out_col="_pos")
    part = F.when(F.col("_pos") < cut, F.lit("train")).otherwise(F.lit("test"))
    return pos.withColumn(part_col, part).drop("_pos")
