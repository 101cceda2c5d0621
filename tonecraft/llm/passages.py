"""Repeated passages, found with content-defined chunks.

A gear hash rolls over the bytes of every text, and a chunk ends where the hash
meets a condition, so the same passage is cut alike wherever it stands: text
inserted before it moves its chunks but does not change them.  Chunks are
deduplicated by digest over the whole corpus.  A chunk that also occurs
elsewhere proves little, being a few words long; a run of such chunks of at
least ``SHORTEST`` bytes is a repeated passage.

Of the occurrences of a chunk the first stays, by doc_id and then by place.
Counting is a grouped aggregate and marking a join between two written tables,
which adaptive execution splits where one passage is very frequent.

A null text counts as empty.  Places count code points from 0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.tables import materialize
from tonecraft.llm.text_blocks import blocks, mix
from tonecraft.tables import load

# Bytes of the shortest passage worth reporting, some 16 words.
SHORTEST = 100
# A chunk may end where these bits of the gear hash are 0 (one byte in 16) and
# no byte of the last SHORTEST_CHUNK was such a place: about 45 bytes a chunk.
CUT_BITS = np.uint32(0b1111 << 16)
SHORTEST_CHUNK = 16
# A chunk without such a place, as in a text that repeats one word, is cut here.
LONGEST_CHUNK = 1024
# The bytes that the bits above depend on.
GEAR_WINDOW = 20

_GEAR = np.random.default_rng(20240301).integers(0, 1 << 32, 256, np.uint32)
_VALUE = np.random.default_rng(20240302).integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes hashed at a time; a chunk is compared by hashes taken relative to its start.
STRIDE = 1 << 21


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash h = 2 h + G[byte], modulo 2**32, after each byte."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        moved = hashes[:-step] << np.uint32(step)
        hashes[step:] += moved
    return hashes


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the chunks of all texts of a block, in order."""
    ends = np.flatnonzero((gear_hash(data) & CUT_BITS) == 0) + 1
    row = np.searchsorted(offsets, ends, "left") - 1  # a text's last byte belongs to it
    inside = ends - offsets[row] >= GEAR_WINDOW
    ends, row = ends[inside], row[inside]
    gap = np.diff(ends, prepend=-SHORTEST_CHUNK) > SHORTEST_CHUNK
    gap[1:] |= row[1:] != row[:-1]
    ends = ends[gap]
    ends = ends[ends < len(data)]
    ends = ends[(data[ends] & 0xC0) != 0x80]  # between characters
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts = np.union1d(ends, filled)
    sizes = np.diff(np.append(starts, len(data)))
    long = np.flatnonzero(sizes > LONGEST_CHUNK)
    if len(long):
        more = np.concatenate([np.arange(starts[i] + LONGEST_CHUNK, starts[i] + sizes[i] - 3, LONGEST_CHUNK) for i in long])
        for _ in range(3):
            more = more + ((data[more] & 0xC0) == 0x80)
        starts = np.union1d(starts, more)
    return starts


def chunk_digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each chunk's bytes."""
    ends = np.append(starts[1:], len(data))
    digests = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        last = max(at + 1, int(np.searchsorted(ends, starts[at] + STRIDE, "right")))
        begin, size = starts[at], int(ends[last - 1] - starts[at])
        place = np.arange(size) - np.repeat(starts[at:last] - begin, ends[at:last] - starts[at:last])
        power = np.full(int(place.max()) + 1, _BASE)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        digests[at:last] = np.add.reduceat(_VALUE[data[begin:begin + size]] * power[place], starts[at:last] - begin)
        at = last
    return mix(digests + (ends - starts).astype(np.uint64))


def text_chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk: row (of ``docs``), doc_id, start and end in code points, bytes, digest."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch):
                if not len(data):
                    continue
                starts = chunk_starts(data, offsets)
                row = np.searchsorted(offsets, starts, "right") - 1
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                ends = np.append(starts[1:], len(data))
                owner = pa.array(row + first)
                yield pa.record_batch({
                    "row": batch.column("row").take(owner), "doc_id": batch.column("doc_id").take(owner),
                    "start": pa.array(letters[starts] - letters[offsets[row]], pa.int32()),
                    "end": pa.array(letters[ends] - letters[offsets[row]], pa.int32()),
                    "bytes": pa.array(ends - starts, pa.int32()),
                    "digest": pa.array(chunk_digests(data, starts).view(np.int64))})

    return docs.select("row", "doc_id", "text").mapInArrow(
        cut, f"row long, doc_id {kind}, start int, end int, bytes int, digest long")


def _runs(chunks: Column) -> Column:
    """Join chunks (start, end, bytes) that follow one another; keep runs of SHORTEST bytes."""
    kind = "struct<start:int,end:int,bytes:int>"
    none = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))

    def step(state: Column, c: Column) -> Column:
        grown = F.struct(state["open"]["start"].alias("start"), c["end"].alias("end"),
                         (state["open"]["bytes"] + c["bytes"]).alias("bytes"))
        follows = state["open"].isNotNull() & (state["open"]["end"] == c["start"])
        closed = F.when(state["open"]["bytes"] >= SHORTEST, F.concat(state["done"], F.array(state["open"])))
        return F.when(follows, F.struct(grown.alias("open"), state["done"].alias("done"))).otherwise(
            F.struct(F.struct(c["start"].alias("start"), c["end"].alias("end"), c["bytes"].alias("bytes")).alias("open"),
                     F.coalesce(closed, state["done"]).alias("done")))

    return F.aggregate(F.array_sort(chunks), none, step, lambda s: F.coalesce(
        F.when(s["open"]["bytes"] >= SHORTEST, F.concat(s["done"], F.array(s["open"]))), s["done"]))


def find_repeats(docs: DataFrame) -> DataFrame:
    """The passages of every text that occur more than once in the corpus.

    Returns one row per row of ``docs``: doc_id, repeated (all such passages)
    and later (those parts of which an earlier copy stays).
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    chunks = materialize(text_chunks(rows), "chunks")
    known = chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "start")).alias("first"))
    known = materialize(known.filter("n > 1").select("digest", F.col("first.row").alias("first_row"),
                                                     F.col("first.start").alias("first_start")), "repeated-chunks")
    chunk = F.struct("start", "end", "bytes")
    first = (F.col("row") == F.col("first_row")) & (F.col("start") == F.col("first_start"))
    found = chunks.join(known, "digest").groupBy("row").agg(
        F.collect_list(chunk).alias("all"), F.collect_list(F.when(~first, chunk)).alias("later"))
    found = found.select("row", _runs(F.col("all")).alias("repeated"), _runs(F.col("later")).alias("later"))
    ids = chunks.filter("start = 0").select("row", "doc_id")
    empty = docs.filter(F.coalesce(F.length("text"), F.lit(0)) == 0).select(F.lit(None).cast("long").alias("row"), "doc_id")
    none = F.array().cast("array<struct<start:int,end:int,bytes:int>>")
    return ids.unionByName(empty).join(found, "row", "left").select(
        "doc_id", F.coalesce("repeated", none).alias("repeated"), F.coalesce("later", none).alias("later"))


def cut_passages(text: Column, passages: Column) -> Column:
    """The text without the given passages; an empty one for a null text."""
    begins = F.concat(F.array(F.lit(0)), F.transform(passages, lambda p: p["end"]))
    ends = F.concat(F.transform(passages, lambda p: p["start"]), F.array(F.length(text)))
    return F.array_join(F.transform(F.arrays_zip(begins.alias("begin"), ends.alias("end")),
                                    lambda g: F.substring(text, g["begin"] + 1, g["end"] - g["begin"])), "")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: whether passages of it occur elsewhere, where, and how much an earlier copy makes needless."""
    total = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    places = F.transform("repeated", lambda s: F.concat_ws(":", s["start"].cast("string"), s["end"].cast("string")))
    return find_repeats(load(spark, folder, "documents")).select(
        "doc_id", (F.size("repeated") > 0).alias("has_repeats"), total(F.col("repeated")).alias("repeated_chars"),
        total(F.col("later")).alias("removable_chars"), F.array_join(places, ",").alias("passages"))
