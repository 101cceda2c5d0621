"""Periodic runs: stretches of words that repeat with one period, and texts without the repeats.

A run is a stretch of words in which words a period apart are equal and which no
neighbouring word extends.  It counts from ``LEAST_REPEATS`` periods and
``LEAST_WORDS`` words on.  Generated loops and pasted templates show up as such
runs; ``collapsed`` keeps the first period of each.

Every run holds a Lyndon word (one smaller than all its proper suffixes) of the
length of its period, under an alphabet's order or the reverse of it, and that is
the longest Lyndon word at its place.  The first phase of Baier's suffix sorting
finds these words for all places at once, as groups of equal ones, in linear time.
Where a group's word stands three times in a row, the longest common extensions
on both sides give the run.

Stretches in which no such run fits are skipped before that: in a run, all words
but those of the first period have an equal one at most a period before them.

Texts are judged one by one where they are read, so nothing is shuffled.  Words
are separated by spaces, tabs and line ends.  A null text has no words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecraft.llm.text_blocks import blocks

LEAST_WORDS = 6
# Whole periods in a run, at least; the search relies on four or more.
LEAST_REPEATS = 4

RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of the longest Lyndon word at each place, and a number shared by equal words.

    Symbols are positive; 0 separates texts, and no word reaches over it.  Groups
    start as the places of one symbol and are taken from the highest down.  Each
    place of a group is appended to the word of the nearest place before it that
    is still in a lower group, which moves that place to a new group just above
    its old one.
    """
    kinds, group = np.unique(np.append(symbols, 0), return_inverse=True)
    group = group[:-1]
    order = np.argsort(group, kind="stable")
    members = [m.tolist() for m in np.split(order, np.searchsorted(group[order], np.arange(1, len(kinds))))]
    group, n = group.tolist(), len(symbols)
    length = [1] * len(kinds)
    lower, upper = list(range(-1, len(kinds) - 1)), list(range(1, len(kinds) + 1))
    upper[-1] = -1
    # Neighbours among the places whose group is still to come; the last entry,
    # also reached as -1, stands for both ends.
    before, after = list(range(-1, n)), list(range(1, n + 2))
    now = len(kinds) - 1
    while now > 0:
        often: dict[int, int] = {}
        for i in members[now]:
            if group[i] == now:
                a, b = before[i], after[i]
                after[a], before[b] = b, a
                often[a] = often.get(a, 0) + 1
        often.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in often.items():
            if group[place]:
                moved.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moved, reverse=True):
            new, above = len(length), upper[old]
            places = moved[times, old]
            length.append(length[old] + times * length[now])
            members.append(places)
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
            for place in places:
                group[place] = new
        now = lower[now]
    group = np.array(group, np.int64)
    return np.array(length, np.int64)[group], group


def _repetitive(words: np.ndarray) -> np.ndarray:
    """Which words may belong to a run; all that do are among them."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    back = np.full(len(words), len(words))
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    edges = np.zeros(len(words) + 1, np.int64)
    period = 1  # this pass looks for periods from here to below its double
    while LEAST_REPEATS * period <= len(words):
        near = np.concatenate([[False], (back < 2 * period) & (words > 0), [False]])
        start, end = np.flatnonzero(near[1:] & ~near[:-1]), np.flatnonzero(near[:-1] & ~near[1:])
        fits = end - start >= max((LEAST_REPEATS - 1) * period, LEAST_WORDS - 2 * period + 1)
        np.add.at(edges, np.maximum(start[fits] - 2 * period + 1, 0), 1)
        np.add.at(edges, end[fits], -1)
        period *= 2
    return (np.cumsum(edges[:-1]) > 0) & (words > 0)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values two arrays have in common."""
    at, size = 0, 64
    while True:
        x, y = a[at:at + size], b[at:at + size]
        n = min(len(x), len(y))
        differ = x[:n] != y[:n]
        if differ.any():
            return at + int(differ.argmax())
        at += n
        if n < size:
            return at
        size *= 2


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), sorted.  Texts are separated by distinct negative values."""
    kept = _repetitive(words)
    # The place after a stretch stays as its separator.
    places = np.flatnonzero(kept | np.append(False, kept[:-1]))
    symbols = np.where(kept, words, 0)[places]
    found = set()
    for ordered in (symbols, np.where(symbols, symbols.max(initial=0) + 1 - symbols, 0)):
        length, group = lyndon_groups(ordered)
        i = np.flatnonzero(ordered)
        i = i[i + 2 * length[i] < len(ordered)]
        i = i[(group[i] == group[i + length[i]]) & (group[i] == group[i + 2 * length[i]])]
        thrice = np.zeros(len(ordered), bool)
        thrice[i] = True
        earlier = np.maximum(i - length[i], 0)
        first = i[~(thrice[earlier] & (group[earlier] == group[i]) & (earlier < i))]
        for at, period in zip(places[first].tolist(), length[first].tolist(), strict=True):
            start = at - _common(words[:at][::-1], words[:at + period][::-1])
            end = at + period + _common(words[at:], words[at + period:])
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.add((start, end - start, period))
    return sorted(found)


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs (by start, then period) and collapsed.

    ``collapsed`` is the text's words joined by single spaces, without those that
    some run holds after its first period.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch):
                data = data.tobytes()
                texts = [data[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                number = defaultdict(count(1).__next__)
                ids: list[int] = []
                for row, words in enumerate(texts):
                    ids += map(number.__getitem__, words)
                    ids.append(-1 - row)
                first = np.cumsum([0] + [len(words) + 1 for words in texts])
                runs: list[list[dict]] = [[] for _ in texts]
                kept = list(texts)
                repeats: dict[int, np.ndarray] = {}
                for at, length, period in runs_of(np.array(ids, np.int64)):
                    row = int(np.searchsorted(first, at, "right")) - 1
                    at -= int(first[row])
                    runs[row].append({"start": at, "length": length, "period": period})
                    repeats.setdefault(row, np.zeros(len(texts[row]), bool))[at + period:at + length] = True
                for row, dropped in repeats.items():
                    kept[row] = [texts[row][i] for i in np.flatnonzero(~dropped).tolist()]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "n_words": pa.array(map(len, texts), pa.int64()),
                    "runs": pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                    "collapsed": pa.array(map(b" ".join, kept), pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_words long, runs {RUN_TYPE}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.short")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.short")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
