"""Products of a sparse table with a table of vectors, and of a table of vectors with itself.

``weighted_sums`` multiplies ``(row, word, n)`` entries with ``(word, vector)`` rows.
Both are dealt by block of words, so that a task holds one block as a matrix and
multiplies the entries of some rows with it.  Entries never carry a vector; only
the sums do.

``gram`` gives the products of all columns of a table with each other, a small matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 300
# Words of one block (60 MB of float32 values at 300 dimensions).
BLOCK_WORDS = 50_000
# Entries that one task multiplies at a time.
TILE = 4096


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def vector_rows(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _multiply(entries: pa.Table, vectors: pa.Table) -> pa.Table:
    """The weighted sum of the vectors of each row's words, and how much weight had a vector and had none."""
    rows = _column(entries, "row").dictionary_encode()
    owner, n_rows = rows.indices.to_numpy(zero_copy_only=False), len(rows.dictionary)
    weight = _column(entries, "n").to_numpy(zero_copy_only=False).astype(np.float64)
    place = pc.index_in(_column(entries, "word"), _column(vectors, "word"))
    known = place.is_valid().to_numpy(zero_copy_only=False)
    place = place.fill_null(0).to_numpy(zero_copy_only=False)
    matrix = pc.list_flatten(_column(vectors, "vector")).to_numpy(zero_copy_only=False).reshape(len(vectors) or 1, -1)
    total = np.zeros((n_rows, matrix.shape[1]))
    order = np.flatnonzero(known)
    order = order[np.argsort(owner[order], kind="stable")]
    for at in range(0, len(order), TILE):
        own = order[at:at + TILE]
        first = np.flatnonzero(np.diff(owner[own], prepend=-1))
        total[owner[own][first]] += np.add.reduceat(matrix[place[own]] * weight[own][:, None], first)
    count = lambda which: np.bincount(owner[which], weight[which], n_rows).astype(np.float64)
    return pa.table({"row": rows.dictionary, "total": vector_rows(total), "known": count(known), "unknown": count(~known)})


def weighted_sums(entries: DataFrame, vectors: DataFrame, slices: int) -> DataFrame:
    """(row, total, known, unknown) for each row of ``entries`` (row, word, n).

    ``total`` sums n times the vector of each word that has one, ``known`` and
    ``unknown`` sum n over the words with and without.  Rows are dealt to
    ``slices`` tasks for each block of words.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_WORDS))
    block = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    left = entries.select("row", "word", "n", block.alias("block"), F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"))
    right = vectors.select("word", "vector", block.alias("of_block"), F.explode(
        F.sequence(F.lit(0), F.lit(slices - 1))).alias("of_slice"))
    kind = entries.schema["row"].dataType.simpleString()
    sums = left.groupBy("block", "slice").cogroup(right.groupBy("of_block", "of_slice")).applyInArrow(
        _multiply, f"row {kind}, total array<double>, known double, unknown double")
    if blocks == 1:
        return sums
    # A block without words gives sums without values.
    totals = sums.filter(F.size("total") > 0).groupBy("row").agg(Summarizer.sum(array_to_vector("total")).alias("total"))
    counts = sums.groupBy("row").agg(F.sum("known").alias("known"), F.sum("unknown").alias("unknown"))
    return counts.join(totals, "row", "left").select("row", vector_to_array("total").alias("total"), "known", "unknown")


def gram(rows: DataFrame, as_matrix: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of the products of each row with itself, summed up by row of the result in the cluster.

    ``as_matrix`` gives the numbers of a batch of rows.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                m = as_matrix(batch)
                total = total + m.T @ m
        if np.ndim(total):
            yield pa.record_batch({"i": np.arange(len(total)), "values": pa.array(list(total), pa.list_(pa.float64()))})

    sums = rows.mapInArrow(partial, "i long, values array<double>").groupBy("i").agg(
        Summarizer.sum(array_to_vector("values")).alias("values")).orderBy("i").collect()
    return np.array([r["values"].toArray() for r in sums])
