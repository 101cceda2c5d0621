"""Benchmark decontamination with suffix arrays over the training texts.

Every task turns its texts into word ids, sorts the suffixes of each block of
texts into a suffix array, and binary-searches every suffix of the test items
in it.  The hits are grown to the longest verbatim matches and reported with
their places.  No training text is shuffled: a block is searched where it is
read, so the job scales with the number of tasks.

The test items are small next to the corpus.  Every task holds them all, in blocks
of bounded size that are searched in turn.  Equal windows of items are searched
once, and a place of a text is kept for one window of each size at most, so texts
and items that repeat one word take no more memory than others.

A match counts from ``WINDOW`` consecutive words of an item; an item of fewer
words, but not none, has to occur whole.  Words are compared after lower-casing
A-Z, by 64-bit hashes.  A null text has no words.  A null item id marks hits
but is not listed.  Rows that repeat an item id count as one item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.text_blocks import blocks, word_hashes
from tonecraft.tables import load

# Consecutive words of an item that count as a leak.
WINDOW = 10
# Characters of test items searched at a time.
ITEM_BLOCK_CHARS = 16_000_000
# Suffix keys compared, and matches grown, at a time, to bound memory.
KEY_ROWS = 1 << 19
# Words by which matches grow at a time.
STEP = 16

MATCH_TYPE = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


@dataclass
class ItemBlock:
    """Test items as word ids (0 ends an item) with their windows."""

    names: list[str | None]
    vocabulary: np.ndarray  # sorted word hashes; id = place + 1
    words: np.ndarray       # ids of all items, each followed by 0
    first: np.ndarray       # first word of each item
    starts: np.ndarray      # first word of each window, by window and then by the word before it
    item: np.ndarray        # item of each start
    before: np.ndarray      # number of the start's window and word before it as one key, sorted
    windows: np.ndarray     # a start of each distinct window
    sizes: np.ndarray       # words of each distinct window

    @classmethod
    def build(cls, rows: list[tuple[object, str | None]], window: int) -> ItemBlock:
        batch = pa.record_batch({"text": pa.array([t for _, t in rows], pa.large_string())})
        parts = [word_hashes(data, offsets) for _, _, data, offsets in blocks(batch)]
        hashes = np.concatenate([p[0] for p in parts])
        counts = np.concatenate([p[1] for p in parts])
        vocabulary = np.unique(hashes)
        first = np.concatenate([[0], np.cumsum(counts + 1)[:-1]]).astype(np.int64)
        item = np.repeat(np.arange(len(rows)), counts)
        words = np.zeros(len(hashes) + len(rows), np.uint32)
        places = np.arange(len(hashes)) + item
        words[places] = np.searchsorted(vocabulary, hashes) + 1
        left = first[item] + counts[item] - places  # words from here to the item's end
        whole = counts[item] < window
        searched = np.where(whole, places == first[item], left >= window)
        starts, item = places[searched], item[searched]
        sizes = np.where(whole, left, window)[searched]
        # A window of fewer words ends in zeros, so its size is part of its key.
        keys = _keys(words, starts, max(window, 1))
        beyond = np.arange(max(window, 1))[None, :] >= sizes[:, None]
        keys = np.where(beyond, 0, keys.view(">u4").reshape(len(starts), -1)).astype(">u4").view(keys.dtype).ravel()
        _, one, number = np.unique(keys, return_index=True, return_inverse=True)
        before = _pair(number, words[starts - 1] * (starts > 0))
        order = np.argsort(before, kind="stable")
        return cls([None if i is None else str(i) for i, _ in rows], vocabulary, words, first,
                   starts[order], item[order], before[order], starts[one], sizes[one])


def _pair(window: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (window.astype(np.int64) << 32) | word.astype(np.int64)


def item_blocks(items: DataFrame, window: int) -> Iterator[ItemBlock]:
    """Read the test items into blocks of at most ITEM_BLOCK_CHARS characters."""
    rows, chars = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        rows.append((item_id, text))
        chars += len(text or "") + 1
        if chars >= ITEM_BLOCK_CHARS:
            yield ItemBlock.build(rows, window)
            rows, chars = [], 0
    if rows:
        yield ItemBlock.build(rows, window)


def _keys(words: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """The ``span`` word ids from each start as byte strings that sort like them."""
    view = np.lib.stride_tricks.sliding_window_view(np.append(words, np.zeros(span, np.uint32)), span)
    return np.ascontiguousarray(view[starts].astype(">u4")).view(f"S{4 * span}").ravel()


def _hits(words: np.ndarray, items: ItemBlock) -> tuple[np.ndarray, np.ndarray]:
    """Search every distinct window in the suffix array of ``words``: pairs of (window, place)."""
    none = np.zeros(0, np.int64)
    if not len(items.windows):
        return none, none
    span, least = int(items.sizes.max()), int(items.sizes.min())
    # A suffix matters only if enough words known from the items follow.
    ends = np.append(np.flatnonzero(words == 0), len(words))
    known = np.flatnonzero(words)
    known = known[ends[np.searchsorted(ends, known)] - known >= least]
    ids = _keys(items.words, items.windows, span).view(">u4").reshape(-1, span)
    beyond = np.arange(span)[None, :] >= items.sizes[:, None]
    low, high = (np.where(beyond, end, ids).astype(">u4").view(f"S{4 * span}").ravel() for end in (0, 0xFFFFFFFF))
    windows, places = [none], [none]
    for at in range(0, len(known), KEY_ROWS):
        own = known[at:at + KEY_ROWS]
        keys = _keys(words, own, span)
        order = np.argsort(keys)
        keys = keys[order]
        first, last = np.searchsorted(keys, low, "left"), np.searchsorted(keys, high, "right")
        window, inner = _ranges(last - first)
        windows.append(window)
        places.append(own[order[first[window] + inner]])
    return np.concatenate(windows), np.concatenate(places)


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and place within the range of each element of ranges with these sizes."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _matches(words: np.ndarray, items: ItemBlock, window: np.ndarray,
             place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The verbatim matches that start with the given hits: (start in items, place, length), in bounded parts.

    A match starts where the words before it differ or an item begins, so of the
    starts of a window those after the same word as the hit are left out.
    """
    word = words[place - 1] * (place > 0)
    begin, end = np.searchsorted(items.before, window << 32), np.searchsorted(items.before, (window + 1) << 32)
    skip = np.searchsorted(items.before, _pair(window, word), "left")
    after = np.where(word > 0, np.searchsorted(items.before, _pair(window, word), "right"), skip)
    found = (end - begin) - (after - skip)
    total = np.cumsum(found)
    at = 0
    while at < len(found):
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + KEY_ROWS, "right")))
        hit, inner = _ranges(found[at:upto])
        hit += at
        start = begin[hit] + inner
        start = np.where(start < skip[hit], start, start + (after - skip)[hit])
        yield start, place[hit], _lengths(words, items, items.starts[start], place[hit], items.sizes[window[hit]])
        at = upto


def _lengths(words: np.ndarray, items: ItemBlock, start: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many words agree from each start in the items and place in the text on, of which ``size`` are known to."""
    ours = np.lib.stride_tricks.sliding_window_view(np.append(items.words, np.zeros(STEP, np.uint32)), STEP)
    theirs = np.lib.stride_tricks.sliding_window_view(np.append(words, np.zeros(STEP, np.uint32)), STEP)
    length = size.copy()
    grows = np.arange(len(start))
    while len(grows):
        own = ours[start[grows] + length[grows]]
        differ = (own == 0) | (own != theirs[place[grows] + length[grows]])
        more = np.where(differ.any(axis=1), differ.argmax(axis=1), STEP)
        length[grows] += more
        grows = grows[more == STEP]
    return length


def _search(batches: Iterator[pa.RecordBatch], shared: list, listed: bool) -> Iterator[tuple]:
    """Per block of rows: the batch, its rows, and what was found in each; matches and items only if ``listed``."""
    for batch in batches:
        for start, end, data, offsets in blocks(batch):
            hashes, counts = word_hashes(data, offsets)
            row = np.repeat(np.arange(end - start), counts)
            first = np.cumsum(counts + 1) - counts - 1
            places = np.arange(len(hashes)) + row
            hit = np.zeros(len(hashes) + len(counts) + 1, np.int64)
            matches: list[list[tuple]] = [[] for _ in range(end - start)]
            names: list[set[str]] = [set() for _ in range(end - start)]
            for block in shared:
                items = block.value
                ids = np.searchsorted(items.vocabulary, hashes)
                known = np.append(items.vocabulary, np.uint64(0))[ids] == hashes
                words = np.zeros(len(hit), np.uint32)
                words[places] = np.where(known & (ids < len(items.vocabulary)), ids + 1, 0)
                window, place = _hits(words, items)
                np.add.at(hit, place, 1)
                np.add.at(hit, place + items.sizes[window], -1)
                if not listed:
                    continue
                for starts, place, length in _matches(words, items, window, place):
                    rows = np.searchsorted(first, place, "right") - 1
                    for r, s, p, n in zip(rows.tolist(), starts.tolist(), place.tolist(), length.tolist(), strict=True):
                        i = int(items.item[s])
                        matches[r].append((items.names[i], int(items.starts[s] - items.first[i]), p - int(first[r]), n))
                        if items.names[i] is not None:
                            names[r].add(items.names[i])
            covered = np.cumsum(hit)[places] > 0
            n_hit = np.bincount(row[covered], minlength=end - start)
            yield batch, start, end, counts, n_hit, names, matches


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares verbatim with the test items.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside a
    match), item_ids (sorted as strings) and matches, the longest verbatim
    matches with their places in words.
    """
    shared = [docs.sparkSession.sparkContext.broadcast(b) for b in item_blocks(items, window)]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, " \
             f"item_ids array<string>, matches {MATCH_TYPE}"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()),
                           ("doc_word", pa.int32()), ("n_words", pa.int32())])
        for batch, start, end, counts, n_hit, names, matches in _search(batches, shared, listed=True):
            found = [[dict(zip(("item_id", "item_word", "doc_word", "n_words"), m, strict=True))
                      for m in sorted(own, key=lambda m: (m[2], -m[3], m[0] or "", m[1]))] for own in matches]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id")[start:end],
                "n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                "item_ids": pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                "matches": pa.array(found, pa.list_(match))})

    return docs.select("doc_id", "text").mapInArrow(report, schema)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no window with a test item, unchanged."""
    shared = [docs.sparkSession.sparkContext.broadcast(b) for b in item_blocks(items, window)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, start, end, _, n_hit, _, _ in _search(batches, shared, listed=False):
            yield batch.slice(start, end - start).filter(pa.array(n_hit == 0))

    return docs.mapInArrow(keep, docs.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: how many of its words leak benchmark items, and which items."""
    found = find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.col("matches.n_words")), F.lit(0)).alias("longest_match"))
