"""Sums over the neighbours of each word of a corpus, and word vectors learnt from them.

``neighbour_sums`` adds up the vectors of all words that stand near a word.  Each task
counts the neighbours of some words at a time over its share of the texts, so its cost
follows the number of words in the corpus; no table of word pairs is built, which would
grow with the square of the vocabulary.

``learn_vectors`` reads the texts once.  It counts how often each word stands near each
frequent word, and near groups of all others (random projection), and keeps the directions
in which words are neighbours more often than their frequencies explain (correspondence
analysis).  The driver handles matrices of ``COLUMNS`` x ``COLUMNS`` and nothing that
grows with the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.operators.products import DIMENSIONS, gram, vector_rows
from tonecraft.session import checkpoint_root, new_work_path

# Words of the texts that one task slides over: at least and at most, where the corpus has as many.
LEAST_WORDS = 200_000
MOST_WORDS = 32_000_000
# Values of vectors that a task holds (120 MB); larger tables are dealt by dimension too.
HELD_VALUES = 30_000_000
# Places in the texts, and different words, whose neighbours a task counts together.
STRETCH = 4_000
COUNTED_WORDS = 128
# Counts that a task holds at a time (32 MB), where there are many different neighbours.
HELD_COUNTS = 4_000_000
# Partial sums that a task adds up, at ``DIMENSIONS`` values each.
ADDED_ROWS = 100_000
# Columns of the counts that vectors are learnt from. Each of the most frequent words has one of the first to itself.
COLUMNS = 1024
OWN_COLUMNS = 512


def word_code(word: Column) -> Column:
    """The number that stands for a word in texts. In the unlikely case that two words share it, they share a vector."""
    return F.xxhash64(word)


def coded_texts(docs: DataFrame, id_col: str) -> DataFrame:
    """(deal, words, codes) of documents (id, words), written once, as counts and sums read them."""
    path = new_work_path(docs.sparkSession, "coded-texts")
    docs.select(F.xxhash64(id_col).alias("deal"), "words", F.transform("words", word_code).alias("codes")).write.parquet(path)
    return docs.sparkSession.read.schema("deal long, words array<string>, codes array<long>").parquet(path)


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(rows, -1)


def _near_counts(places: np.ndarray, wanted: np.ndarray, column: np.ndarray, weight: np.ndarray, columns: int,
                 window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, counts) for some words at a time: the weight of each column's words near them.

    ``places`` holds the number of the word at each place of the texts, with ``window`` gaps
    at either end; the other arrays go by these numbers.  A frequent word comes more than
    once, each time with the counts of some of its places.
    """
    # Sorted by word, then place; both fit in one number.
    found = np.flatnonzero(wanted[places])
    found |= places[found].astype(np.int64) << 32
    found.sort()
    around = lambda values: np.lib.stride_tricks.sliding_window_view(values[places], 2 * window + 1)
    near_column, near_weight = around(column.astype(np.int32)), around(weight.astype(np.float32))
    most, at = max(1, min(COUNTED_WORDS, HELD_COUNTS // columns)), 0
    while at < len(found):
        first = found[at] >> 32
        some = found[at:at + STRETCH]
        some = some[:np.searchsorted(some, (first + most) << 32)]
        own, place = (some >> 32) - first, (some & 0xFFFFFFFF) - window
        weights = near_weight[place]
        weights[:, window] = 0
        cells = near_column[place] + (own * columns)[:, None]
        counts = np.bincount(cells.ravel(), weights.ravel(), (own[-1] + 1) * columns).reshape(-1, columns)
        words = np.unique(own)
        yield words + first, counts[words]
        at += len(some)


def neighbour_sums(texts: DataFrame, vectors: DataFrame, window: int, n_words: int, dimensions: int = DIMENSIONS,
                   wanted: Column | None = None, single: bool = False) -> DataFrame:
    """(code, total array<float>): for each word of ``vectors`` (code, vector) in the texts, the sum of its neighbours' vectors.

    A neighbour stands at most ``window`` words apart in one of ``texts`` (see
    ``coded_texts``), which have ``n_words`` words in all.  Words without a vector
    add nothing.  ``wanted`` tells whose sums are needed, by default all.  With
    ``single``, each vector has one value other than 0 and is given as its place and
    that value.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    slices = min(cores, -(-n_words // LEAST_WORDS)) if n_words <= cores * MOST_WORDS else cores * -(-n_words // (cores * MOST_WORDS))
    slices, n_vectors = max(1, slices), vectors.count()
    width = dimensions if single else max(1, min(dimensions, HELD_VALUES // max(1, n_vectors)))
    parts = -(-dimensions // width)
    number = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last - 1)))
    read = texts.select(F.pmod("deal", F.lit(slices)).alias("slice"), "codes", number(parts).alias("part"))
    held = vectors.select("code", "vector", (F.lit(True) if wanted is None else wanted).alias("wanted"), number(slices).alias("slice")).select(
        "*", number(parts).alias("part"))
    rows = read.select("slice", "part", "codes", F.lit(None).cast("long").alias("code"), F.lit(None).cast("boolean").alias("wanted"),
                       F.lit(None).cast("array<float>").alias("vector")).unionByName(
        held.select("slice", "part", F.lit(None).cast("array<long>").alias("codes"), "code", "wanted",
                    F.slice("vector", F.col("part") * width + 1, F.lit(width)).alias("vector")))

    def add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sizes, codes, wanted, values, part = [], [], [], [], [], 0
        for batch in batches:
            text, vector = batch.filter(batch.column("codes").is_valid()), batch.filter(batch.column("code").is_valid())
            words.append(pc.list_flatten(text.column("codes")))
            sizes.append(pc.list_value_length(text.column("codes")).to_numpy(zero_copy_only=False))
            if len(vector):
                codes.append(vector.column("code"))
                wanted.append(vector.column("wanted").to_numpy(zero_copy_only=False))
                values.append(_matrix(vector.column("vector"), len(vector)))
                part = vector.column("part")[0].as_py()
        if not codes or not sum(map(len, words)):
            return
        codes, sizes = pa.concat_arrays(codes), np.concatenate(sizes)
        # The last word stands for gaps; its values are zero.
        wanted, values = np.append(np.concatenate(wanted), False), np.concatenate([*values, np.zeros((1, values[0].shape[1]), np.float32)])
        # Each text is followed by a gap as wide as the window, so no window reaches into the next.
        places = np.full(sizes.sum() + window * (len(sizes) + 1), len(codes), np.int32)
        start = 0
        gaps = np.repeat(np.arange(1, len(sizes) + 1, dtype=np.int32), sizes)
        for some in words:
            found = pc.index_in(some, codes).fill_null(len(codes)).to_numpy(zero_copy_only=False)
            places[np.arange(start, start + len(some)) + window * gaps[start:start + len(some)].astype(np.int64)] = found
            start += len(some)
        del words, gaps
        if single:
            column, weight, columns = values[:, 0], values[:, 1], dimensions
        else:
            # A column for each word that has a vector and stands in these texts.
            weight = values.any(axis=1) & (np.bincount(places, minlength=len(values)) > 0)
            column, columns, values = np.cumsum(weight) - weight, max(1, int(weight.sum())), values[weight] if weight.any() else values[-1:]
        for own, counts in _near_counts(places, wanted, np.minimum(column, columns - 1), weight, columns, window):
            total = counts.astype(np.float32) if single else counts.astype(np.float32) @ values
            yield pa.record_batch({"code": codes.take(pa.array(own)), "part": pa.array(np.full(len(own), part, np.int32)), "total": vector_rows(total)})

    def add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        codes = table.column("code").combine_chunks().dictionary_encode()
        total = np.zeros((len(codes.dictionary), dimensions), np.float32)
        own, part, at = codes.indices.to_numpy(), table.column("part").to_numpy(), 0
        for chunk in table.column("total").chunks:
            for each in np.unique(part[at:at + len(chunk)]):
                which = np.flatnonzero(part[at:at + len(chunk)] == each)
                which = which[np.argsort(own[at + which], kind="stable")]
                some = _matrix(chunk.take(pa.array(which)), len(which))
                first = np.flatnonzero(np.diff(own[at + which], prepend=-1))
                total[own[at + which[first]], each * width:each * width + some.shape[1]] += np.add.reduceat(some, first)
            at += len(chunk)
        for at in range(0, len(total), ADDED_ROWS // 10 or 1):
            some = total[at:at + (ADDED_ROWS // 10 or 1)]
            yield pa.record_batch({"code": codes.dictionary[at:at + len(some)], "total": vector_rows(some)})

    sums = (rows.repartitionById(slices * parts, (F.col("slice") * parts + F.col("part")).cast("int"))
            .mapInArrow(add_neighbours, "code long, part int, total array<float>"))
    blocks = max(1, -(-n_vectors * slices * parts * -(-width // DIMENSIONS) // ADDED_ROWS))
    return sums.repartitionById(blocks, F.pmod("code", F.lit(blocks)).cast("int")).mapInArrow(add_slices, "code long, total array<float>")


def _with_frequency(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The sums of a batch relative to the root of each word's frequency, with that root as last column; and the roots."""
    root = np.sqrt(batch.column("n").to_numpy().astype(np.float64))[:, None]
    return np.hstack([_matrix(batch.column("total"), len(batch)) / root, root]), root


def _columns(words: DataFrame) -> DataFrame:
    """(code, vector) of ``words`` (code, n): the column in which each is counted as a neighbour, and its weight there.

    Words that share a column have random signs, so that on average they do not disturb each other.
    """
    spark = words.sparkSession
    frequent = words.orderBy(F.desc("n"), "code").limit(OWN_COLUMNS).select("code").collect()
    own = spark.createDataFrame([(r.code, i) for i, r in enumerate(frequent)], "code long, own int")
    shared = OWN_COLUMNS + F.pmod(F.xxhash64("code", F.lit("column")), F.lit(COLUMNS - OWN_COLUMNS))
    sign = F.when(F.col("own").isNotNull() | (F.pmod(F.xxhash64("code", F.lit("sign")), F.lit(2)) == 0), 1.0).otherwise(-1.0)
    return words.join(F.broadcast(own), "code", "left").select(
        "code", F.array(F.coalesce("own", shared).cast("float"), (sign / F.sqrt("n")).cast("float")).alias("vector"))


def learn_vectors(texts: DataFrame, words: DataFrame, window: int, n_words: int, dimensions: int = DIMENSIONS) -> DataFrame:
    """(word, vector array<float>) for ``words`` (word, n), which occur n times in ``texts``.

    What frequencies alone explain is taken out of the counts.  Directions that the
    corpus lacks are zero.
    """
    checkpoint_root(texts.sparkSession)
    known = words.select("word", "n", word_code(F.col("word")).alias("code")).checkpoint(eager=True)
    sums = neighbour_sums(texts, _columns(known), window, n_words, COLUMNS, single=True)
    sums = sums.join(broadcast_if_small(known), "code").checkpoint(eager=True)
    products = gram(sums.select("n", "total"), lambda batch: _with_frequency(batch)[0])
    if not len(products):
        return known.select("word", F.array_repeat(F.lit(0.0).cast("float"), dimensions).alias("vector"))
    # Without their share along the frequencies, the last row and column.
    expected = products[-1, :-1] / products[-1, -1]
    strength, directions = np.linalg.eigh(products[:-1, :-1] - np.outer(expected, expected) * products[-1, -1])
    turn = (directions * (strength > max(strength[-1], 0.0) * 1e-10))[:, ::-1][:, :dimensions]
    turn = np.vstack([turn, -expected @ turn])

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, root = _with_frequency(batch)
            yield pa.record_batch({"word": batch.column("word"), "vector": vector_rows((values @ turn / root).astype(np.float32))})

    return sums.select("word", "n", "total").mapInArrow(rotate, "word string, vector array<float>")
