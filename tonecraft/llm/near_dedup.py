"""Near duplicates: a similarity join of texts on their sets of word 5-grams.

1. One pass over the texts hashes each text's 5-grams and its MinHash signature.
   Texts with the same set of 5-grams become one representative, so thousands
   of copies cost no more than one text.
2. The signature is cut into bands.  The number of bands and of rows in each
   follow from the recall wanted at the least similarity.  Representatives that
   share a band are linked to the smallest of them, never to each other.
3. Linked representatives form candidate groups.  Within a group the full
   5-gram sets of all members are compared, in blocks of bounded size that
   different tasks take, so neither a task nor the driver holds a whole group.
   A group of several blocks may instead be compared band by band: only
   members that share a band meet, and each two of them are linked only in the
   first band that they share.  Whichever way sends fewer copies of texts is
   taken, so a long chain of half-similar texts costs what its candidate pairs
   cost, and a crowd of close copies is not compared again for each band.
   A task returns the number of links of each member and, in place of all
   pairs, links that keep connected what is connected.
4. Those links give the classes: texts joined by a chain of similar texts.

Two texts are similar if their 5-gram sets have a Jaccard similarity of at
least ``SIMILARITY``.  A text of fewer than five words, but not none, is one
gram.  Texts without words (null and empty ones too) are similar to nothing.
Words are compared after lower-casing A-Z.  Rows may repeat and share ids: each
is judged by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.components import components
from tonecraft.llm.tables import materialize
from tonecraft.llm.text_blocks import blocks, mix, word_hashes
from tonecraft.tables import load

GRAM = 5
SIMILARITY = 0.8
# Share of all pairs at exactly SIMILARITY that have to share a band.
RECALL = 0.995
# Hash functions that a signature may use.
MOST_HASHES = 112
# Texts, and grams of texts, of one block of a candidate group.
BLOCK_TEXTS = 1536
BLOCK_GRAMS = 4_000_000
# Grams compared at a time within a block.
STRIPE = 4096


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """The most selective (bands, rows) within ``most`` hashes that reach the recall."""
    found = (1, 1)
    for rows in range(1, most + 1):
        bands = 1 if similarity >= 1 else int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))
        if bands * rows <= most:
            found = (bands, rows)
    return found


def gram_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 5-grams of a block's texts: their rows and 32-bit hashes, in order."""
    hashes, words = word_hashes(data, offsets)
    first, last = np.cumsum(words) - words, np.cumsum(words)
    grams = np.zeros(max(len(hashes) - GRAM + 1, 0), np.uint64)
    row = np.repeat(np.arange(len(words)), words)
    for i in range(GRAM):
        grams = mix(grams + hashes[i:i + len(grams)])
    whole = row[:len(grams)] == row[GRAM - 1:GRAM - 1 + len(grams)]
    short = np.flatnonzero((words > 0) & (words < GRAM))
    rest = np.zeros(len(short), np.uint64)
    for i in range(GRAM - 1):
        more = first[short] + i < last[short]
        rest[more] = mix(rest[more] + hashes[first[short][more] + i])
    keys = np.concatenate([(row[:len(grams)][whole].astype(np.uint64) << np.uint64(32)) | (grams[whole] >> np.uint64(32)),
                           (short.astype(np.uint64) << np.uint64(32)) | (rest >> np.uint64(32))])
    keys = np.unique(keys)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """One row per text that has words: row, doc_id, text_key, grams, set_a and set_b (digests of the set), bands."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    factors = np.random.default_rng(20240303).integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in blocks(batch):
                row, grams = gram_sets(data, offsets)
                if not len(row):
                    continue
                first = np.flatnonzero(np.diff(row, prepend=-1))
                owner = pa.array(row[first] + start)
                wide = mix(grams.astype(np.uint64) + np.uint64(1))
                found = np.zeros((len(first), bands), np.uint64)
                for b in range(bands):
                    for factor in factors[b]:
                        found[:, b] = mix(found[:, b] + np.minimum.reduceat(wide * factor, first))
                    found[:, b] += np.uint64(b)
                places = pa.array(np.append(first, len(row)).astype(np.int32))
                yield pa.record_batch({
                    **{c: batch.column(c).take(owner) for c in ("row", "doc_id", "text_key")},
                    "grams": pa.ListArray.from_arrays(places, pa.array(grams.view(np.int32))),
                    "set_a": pa.array(np.add.reduceat(wide, first).view(np.int64)),
                    "set_b": pa.array(np.add.reduceat(mix(wide), first).view(np.int64)),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(0, found.size + 1, bands, dtype=np.int32)), pa.array(found.ravel().view(np.int64)))})

    return docs.mapInArrow(sign, f"row long, doc_id {kind}, text_key long, grams array<int>, set_a long, set_b long, "
                                 "bands array<long>")


def _overlaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many grams each two of ``n`` texts share."""
    kinds, place, often = np.unique(values, return_inverse=True, return_counts=True)
    shared = often > 1
    column = (np.cumsum(shared) - 1)[place]
    use = shared[place]
    column, owner = column[use], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((n, n), np.float32)
    for at in range(0, int(shared.sum()), STRIPE):
        a, b = np.searchsorted(column, [at, at + STRIPE])
        own, place = np.unique(owner[a:b], return_inverse=True)
        part = np.zeros((len(own), STRIPE), np.float32)
        part[place, column[a:b] - at] = 1
        total[np.ix_(own, own)] += part @ part.T
    return total


def _smallest_connected(linked: np.ndarray) -> np.ndarray:
    """The first member that each member of a block is connected with."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        if group[start] < 0:
            group[start], edge = start, np.array([start])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (group < 0))
                group[edge] = start
    return group


def compare_block(members: pa.Table) -> pa.Table:
    """Compare the gram sets of one block, or of two blocks with each other.

    Members that meet because of band number ``at`` are linked only if they
    share no band before it; ``at`` is null where whole groups are compared.
    Returns node, near (the smallest node of the block connected with it) and
    links (texts that are similar to it, copies counted each).
    """
    members = members.combine_chunks().sort_by("node")
    grams = members.column("grams").combine_chunks()
    grams = grams.chunk(0) if isinstance(grams, pa.ChunkedArray) else grams
    sizes = np.diff(grams.offsets.to_numpy()).astype(np.float32)
    values = grams.flatten().to_numpy(zero_copy_only=False)
    common = _overlaps(values, np.repeat(np.arange(len(sizes)), sizes.astype(np.int64)), len(sizes))
    linked = common >= np.float32(SIMILARITY - 1e-6) * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    at = members.column("at")[0].as_py()
    if at:
        bands = members.column("bands").combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
        for band in bands[:, :at].T:
            linked &= band[:, None] != band[None, :]
    side = members.column("block").to_numpy()
    if members.column("i")[0].as_py() != members.column("j")[0].as_py():
        linked &= side[:, None] != side[None, :]
    nodes, copies = members.column("node").to_numpy(), members.column("copies").to_numpy()
    return pa.table({"node": nodes, "near": nodes[_smallest_connected(linked)], "links": linked @ copies})


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """The groups of representatives that share bands: (node, component)."""
    bands = materialize(sets.select("node", F.explode("bands").alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).filter("n > 1")
    shared = materialize(shared.select("band", "least"), "shared-bands")
    return components(bands.join(shared, "band").select("least", "node").filter("least < node"))


def _block_counts(members: DataFrame, *key: str) -> DataFrame:
    """Into how many blocks the members of each ``key`` are dealt, and how many copies of texts that sends."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_grams") / BLOCK_GRAMS)).cast("int")
    return members.groupBy(*key).agg(F.count("*").alias("n"), blocks.alias("blocks")).withColumn(
        "sent", F.col("n") * F.col("blocks"))


def _deal(members: DataFrame) -> DataFrame:
    """The members of candidate groups, once for each task that compares them.

    Rows with equal bucket, at, i and j go to one task.
    """
    groups = materialize(_block_counts(members, "component"), "group-sizes")
    banded = members.join(groups.filter("blocks > 1").select("component"), "component", "left_semi").select(
        "*", F.posexplode("bands").alias("at", "bucket"))
    buckets = materialize(_block_counts(banded, "component", "bucket").filter("n > 1"), "bucket-sizes")
    by_band = materialize(
        buckets.groupBy("component").agg(F.sum("sent").alias("sent_by_band")).join(groups, "component")
        .filter("sent_by_band < sent").select("component"), "groups-by-band")

    whole = members.join(by_band, "component", "left_anti").join(groups, "component").select(
        F.col("component").alias("bucket"), F.lit(None).cast("int").alias("at"), "node", "copies", "grams",
        F.lit(None).cast("array<long>").alias("bands"), "blocks")
    banded = banded.join(by_band, "component", "left_semi").join(
        buckets.select("component", "bucket", "blocks"), ["component", "bucket"]).select(*whole.columns)
    dealt = whole.unionByName(banded).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", "at", "node", "copies", "grams", "bands", "block",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every text, and how many texts it is similar to.

    Returns one row per row of ``docs``: doc_id, text_key (a hash of the text),
    class_id (the smallest doc_id of the class), n_links (other rows that are
    similar, copies counted each) and first, true for one row of each class.
    """
    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", key, "text")
    signed = materialize(signatures(keyed, *choose_bands()), "signatures")
    same = ["set_a", "set_b"]
    sets = materialize(signed.groupBy(*same).agg(F.min("row").alias("node"), F.count("*").alias("copies")), "gram-sets")
    groups = materialize(_candidate_groups(
        signed.select("row", "bands").join(sets.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")),
        "candidates")

    members = groups.join(sets.select("node", "copies"), "node").join(
        signed.select(F.col("row").alias("node"), "grams", F.size("grams").alias("n_grams"), "bands"), "node")
    compared = materialize(_deal(materialize(members, "members")).groupBy("bucket", "at", "i", "j").applyInArrow(
        compare_block, "node long, near long, links long"), "compared")

    degrees = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(compared.select("near", "node")).withColumnRenamed("component", "class")
    sets = materialize(sets.join(degrees, "node", "left").join(classes, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class", "node").alias("class")), "set-classes")
    found = materialize(signed.select("row", "doc_id", "text_key", *same).join(sets, same), "classes")
    named = found.groupBy("class").agg(F.min(F.struct("doc_id", "row")).alias("least"))
    found = found.join(materialize(named, "class-names"), "class").select(
        "doc_id", "text_key", F.col("least.doc_id").alias("class_id"), "n_links",
        (F.col("row") == F.col("least.row")).alias("first"))
    wordless = keyed.filter(~F.coalesce("text", F.lit("")).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    return found.union(wordless.select("doc_id", "text_key", "doc_id", F.lit(0).cast("long"), F.lit(True)))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the one with the smallest doc_id."""
    kept = find_near_duplicates(docs).filter("first").select(
        F.col("doc_id").alias("kept_doc_id"), F.col("text_key").alias("kept_key"))
    key = "near_duplicate_text_key"
    return (docs.withColumn(key, F.xxhash64(F.coalesce("text", F.lit(""))))
            .join(kept, F.col(key).eqNullSafe(F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("kept_doc_id")), "left_semi")
            .dropDuplicates([key, "doc_id"]).drop(key))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its class of near duplicates and how many documents it is similar to."""
    return find_near_duplicates(load(spark, folder, "documents")).select("doc_id", "class_id", "n_links")
