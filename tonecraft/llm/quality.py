"""Text quality scores from a generalised additive model with interactions.

One pass over the texts computes a dozen shape features per document and writes
them as a small table.  The model learns from labelled rows of that table: each
feature is cut into bins, and shallow trees, boosted in turn over all features,
add up to one lookup table per feature.  Pairs of features whose joint effect
remains get tables of their own.  A score is the sum of one entry per table,
so scoring is a few array additions per document.

Only the text is used.  A null text counts as empty and gets a score like any
other.  The model is fitted on about ``TRAINING_ROWS`` labelled rows at most,
chosen by a hash of doc_id; all documents are scored.  Repeated labels of a document
are averaged, null labels are ignored, and without any label each score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.tables import materialize
from tonecraft.llm.text_blocks import blocks, word_hashes
from tonecraft.tables import load

TRAINING_ROWS = 50_000
HELD_OUT_FOLDS = 5
# Score from which a document is predicted to be good.
GOOD = 0.3

FEATURES = ("log_words", "bytes_per_word", "upper", "digits", "symbols", "marks", "exclamations", "spaces",
            "line_ends", "distinct_words", "repeated_neighbours", "distinct_triples")

_BYTES = np.arange(256)
_IS = {
    "letters": (_BYTES >= 128) | np.isin(_BYTES, [ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]),
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "symbols": np.isin(_BYTES, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]),
    "marks": np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"]),
    "exclamations": _BYTES == ord("!"),
    "spaces": _BYTES == ord(" "),
    "line_ends": _BYTES == ord("\n"),
}


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's part of an array."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _distinct(hashes: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes (to 40 bits) per row."""
    keys = np.unique((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=n)


def block_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The FEATURES of each text of a block, one row per text."""
    size = np.maximum(np.diff(offsets), 1)
    share = {name: _per_row(table[data], offsets) for name, table in _IS.items()}
    hashes, words = word_hashes(data, offsets)
    row, n = np.repeat(np.arange(len(words)), words), len(words)
    some = np.maximum(words, 1)
    near = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    triples = hashes[2:] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[:-2] * np.uint64(7)
    whole = row[2:] == row[:-2]
    return np.column_stack([
        np.log1p(words), share["letters"] / some, share["upper"] / np.maximum(share["letters"], 1),
        *(share[k] / size for k in ("digits", "symbols", "marks", "exclamations", "spaces", "line_ends")),
        _distinct(hashes, row, n) / some, np.bincount(row[1:][near], minlength=n) / some,
        _distinct(triples[whole], row[2:][whole], n) / np.maximum(words - 2, 1)])


def text_features(docs: DataFrame) -> DataFrame:
    """doc_id and the features of each text, one row per row of ``docs``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch):
                found = block_features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), *map(pa.array, np.ascontiguousarray(found.T))],
                    ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, ", ".join([f"doc_id {kind}", *(f"{f} double" for f in FEATURES)]))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and pairs of features."""

    bins: int = 48
    pair_bins: int = 8
    pairs: int = 6
    cycles: int = 200
    rate: float = 0.1
    smoothing: float = 5.0
    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def _leaf(self, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return gradient / (weight + self.smoothing)

    def _gain(self, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return gradient ** 2 / (weight + self.smoothing)

    def _tree(self, gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
        """The value of each bin under a tree of the given depth."""
        if depth and len(gradient) > 1:
            g, w = np.cumsum(gradient), np.cumsum(weight)
            gains = self._gain(g[:-1], w[:-1]) + self._gain(g[-1] - g[:-1], w[-1] - w[:-1])
            cut = int(np.argmax(gains)) + 1
            if gains[cut - 1] > self._gain(g[-1], w[-1]) + 1e-9:
                return np.concatenate([self._tree(gradient[:cut], weight[:cut], depth - 1),
                                       self._tree(gradient[cut:], weight[cut:], depth - 1)])
        return np.full(len(gradient), self._leaf(gradient.sum(), weight.sum()))

    def _pair_tree(self, gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """The best cut of a pair's grid into four parts: its gain and values."""
        best, values = 0.0, np.zeros_like(gradient)
        for i in range(1, gradient.shape[0]):
            for j in range(1, gradient.shape[1]):
                parts = [(slice(*a), slice(*b)) for a in ((0, i), (i, None)) for b in ((0, j), (j, None))]
                sums = [(gradient[p].sum(), weight[p].sum()) for p in parts]
                gain = sum(self._gain(g, w) for g, w in sums)
                if gain > best:
                    best, values = gain, np.zeros_like(gradient)
                    for p, (g, w) in zip(parts, sums, strict=True):
                        values[p] = self._leaf(g, w)
        return best, values

    @staticmethod
    def _cuts(x: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1]))

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from features ``x`` and labels ``y`` between 0 and 1."""
        if not len(y):
            return self
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(share / (1 - share)))
        self.edges = [self._cuts(c, self.bins) for c in x.T]
        self.pair_edges = [self._cuts(c, self.pair_bins) for c in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        places = [np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T, strict=True)]
        coarse = [np.searchsorted(e, c, "right") for e, c in zip(self.pair_edges, x.T, strict=True)]
        total = np.full(len(y), self.start)

        def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(place, y - p, size), np.bincount(place, p * (1 - p), size)

        for _ in range(self.cycles):
            for place, table in zip(places, self.tables, strict=True):
                step = self.rate * self._tree(*sums(place, len(table)))
                table += step
                total += step[place]

        grids = {}
        for a, b in combinations(range(x.shape[1]), 2):
            shape = len(self.pair_edges[a]) + 1, len(self.pair_edges[b]) + 1
            grids[a, b] = coarse[a] * shape[1] + coarse[b], shape
        joint = lambda pair: self._pair_tree(*(s.reshape(grids[pair][1]) for s in sums(grids[pair][0], np.prod(grids[pair][1]))))
        chosen = sorted(grids, key=lambda pair: -joint(pair)[0])[:self.pairs]
        self.pair_tables = {pair: np.zeros(grids[pair][1]) for pair in chosen}
        for _ in range(self.cycles // 10):
            for pair, table in self.pair_tables.items():
                step = self.rate * joint(pair)[1]
                table += step
                total += step.ravel()[grids[pair][0]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely label 1 is for each row of features."""
        total = np.full(len(x), self.start)
        for edges, table, column in zip(self.edges, self.tables, x.T, strict=False):
            total += table[np.searchsorted(edges, column, "right")]
        for (a, b), table in self.pair_tables.items():
            total += table[np.searchsorted(self.pair_edges[a], x[:, a], "right"),
                           np.searchsorted(self.pair_edges[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in HELD_OUT_FOLDS, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def fit_quality(features: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model on labelled rows that are not held out."""
    known = labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label"))
    labelled = materialize(features.join(known, "doc_id"), "labelled-features")
    share = TRAINING_ROWS / max(labelled.count(), 1)
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = chosen.select("label", *FEATURES).toPandas().to_numpy(np.float64)
    return AdditiveModel().fit(rows[:, 1:], rows[:, 0])


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1) of each row of features."""
    shared = features.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy() for f in FEATURES])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(shared.value.score(x))})

    return features.mapInArrow(score, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from the labelled ones."""
    features = materialize(text_features(load(spark, folder, "documents")), "text-features")
    scores = score_quality(features, fit_quality(features, load(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
