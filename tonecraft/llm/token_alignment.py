"""How two tokenizers cut the same texts, and which of their tokens go together.

Both tokenizers' tokens cover the same bytes, so every text falls into groups: the
smallest pieces at whose ends tokens of both sides end.  An A token and a B token
whose bytes overlap are linked.  How often two ids are linked over the whole corpus
says which A ids stand for a B id, as needed to carry embeddings or distilled
probabilities from one vocabulary to the other.

1. Texts are shuffled by their full text, and each distinct text is tokenized and
   aligned once.  Copies count by their number.
2. Texts are aligned in blocks of bounded size.  A block lists its distinct id pairs
   once; its texts refer to them by place.  Corpus-wide counts are summed over the
   blocks' lists.
3. Each block gets the counts of its own pairs back and sums them up by text.  No
   table of all pairs is held anywhere, and no link is a row of its own.
4. The measures are joined to the documents by a digest of the text.

Side A is a byte-level BPE file of the ``tokenizers`` library, side B a
``sentencepiece`` model that puts a space before the text; A gets that space too.
Strings that spell special tokens are plain text.  A text that is null or empty, or
whose B tokens do not spell it (U+2581 stands for a space there), has no tokens.
Rows are judged one by one, also if ids repeat.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.bpe import WordTable, default_tokenizer, piece_table, read_tokenizer
from tonecraft.llm.tables import materialize
from tonecraft.llm.text_blocks import blocks
from tonecraft.tables import load

# Text bytes aligned at a time; the arrays for it take about 50 times as much.
ALIGNED_BYTES = 4 << 20
# Words whose B tokens a task remembers before it starts anew.
TASK_WORDS = 150_000

PAIR_TYPE = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
ALIGNED = ("block long, text_key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "places array<int>, times array<int>, pairs array<struct<a:int,b:int,n:long>>")
MEASURED = "text_key string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def default_piece_model() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> bytes:
    """The sentencepiece model's content, which is small and travels to the tasks."""
    with open(path, "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts with a sentencepiece model, each word once.

    No piece goes on over the start of a word, so words can be encoded apart.
    """

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces that span words are not supported")
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.words = regex.compile(" +[^ ]*+")
        self.known: dict[str, bytes | None] = {}

    def _encode_word(self, word: str) -> bytes | None:
        """The ids of a word with its space, as 32-bit integers; None if they do not spell it."""
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id("▁")]
        spelt = b"".join(map(self.pieces.__getitem__, ids)) == word.encode()
        return np.array(ids, np.int32).tobytes() if spelt else None

    def __call__(self, text: str) -> bytes:
        """The ids of a text that starts with a space; none if they do not spell it."""
        if "▁" in text:
            return b""
        words = self.words.findall(text)
        if len(self.known) > TASK_WORDS:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = self._encode_word(word)
        ids = list(map(self.known.get, words))
        return b"" if None in ids else b"".join(ids)


class Aligner:
    """Tokenizes texts on both sides and links the tokens that overlap."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.encode_a = WordTable(tokenizer_json, {}).encoding.encode_to_numpy
        self.encode_b = PieceEncoder(piece_model)
        self.a_sizes = np.array([len(p) for p in piece_table(tokenizer_json)], np.int32)
        self.b_sizes = np.array([len(p) for p in self.encode_b.pieces], np.int32)
        # Each id as text with what may follow it, to write groups from one table.
        self.written = np.array([f"{i}{mark}" for n, marks in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;"))
                                 for mark in marks for i in range(n)], "S")

    def tokenize(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both sides.  A's always spell the text; where B's do not, both sides have none."""
        none = np.zeros(0, np.int32)
        b = [np.frombuffer(self.encode_b(" " + text), np.int32) if text else none for text in texts]
        a = [self.encode_a(" " + text).astype(np.int32) if len(ids) else none for text, ids in zip(texts, b, strict=True)]
        return a, b

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Numbers of tokens, groups and links and the written groups of each text; ids and text of each link."""
        a_lists, b_lists = self.tokenize(texts)
        n_a, n_b = (np.array(list(map(len, lists)), np.int64) for lists in (a_lists, b_lists))
        a, b = (np.concatenate([np.zeros(0, np.int32), *lists]) for lists in (a_lists, b_lists))
        a_ends, b_ends = np.cumsum(self.a_sizes[a], dtype=np.int64), np.cumsum(self.b_sizes[b], dtype=np.int64)
        ends = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.uint8)
        ends[a_ends] = 1
        ends[b_ends] += 2
        # Between two neighbouring ends lies the overlap of one A and one B token.
        cuts = np.flatnonzero(ends)
        sides = ends[cuts]
        a_at, b_at = (np.cumsum(side, dtype=np.int32) - side for side in (sides & 1, sides >> 1))
        last_a, last_b = a_at[sides == 3], b_at[sides == 3]  # the tokens that end the groups
        text_of_a = np.repeat(np.arange(len(texts), dtype=np.int32), n_a)
        count = lambda at: np.bincount(text_of_a[at], minlength=len(texts))
        return {"n_a": n_a, "n_b": n_b, "n_groups": count(last_a), "n_links": count(a_at),
                "groups": self._write_groups(a, b, last_a, last_b, n_a + n_b),
                "a": a[a_at], "b": b[b_at], "text": text_of_a[a_at]}

    def _write_groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                      sizes: np.ndarray) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3`` for each text."""
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        mark_a, mark_b = a.copy(), b + np.int32(2 * len(self.a_sizes))
        mark_a[last_a] += len(self.a_sizes)
        mark_b[last_b] += len(self.b_sizes)
        order = np.empty(len(a) + len(b), np.int32)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = mark_a
        order[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = mark_b
        ends = np.cumsum(sizes)
        return [self.written[order[end - n:end]].tobytes().replace(b"\0", b"")[:-1]
                for n, end in zip(sizes.tolist(), ends.tolist(), strict=True)]


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    """Values as lists of their owners, which are in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), values)


def _aligned_block(found: dict, copies: np.ndarray, keys: pa.Array, block: int) -> pa.RecordBatch:
    """A row for each text and a last one that lists the block's distinct pairs."""
    n = len(keys)
    pairs = pa.array((found["a"].astype(np.int64) << 32) | found["b"]).dictionary_encode()
    places = pairs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Values are counted in the order in which they first occur, so texts stay in order.
    counted = pc.value_counts(pa.array((found["text"].astype(np.int64) << 32) | places))
    owner, place = np.divmod(counted.field("values").to_numpy(), 1 << 32)
    times = counted.field("counts").to_numpy()
    kinds = pairs.dictionary.to_numpy(zero_copy_only=False)
    weight = np.zeros(len(kinds), np.int64)
    np.add.at(weight, place, times * copies[owner])
    listed = pa.StructArray.from_arrays([pa.array(x) for x in (
        (kinds >> 32).astype(np.int32), (kinds & 0xFFFFFFFF).astype(np.int32), weight)], fields=list(PAIR_TYPE))
    digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found["groups"]]
    return pa.record_batch({
        "block": pa.array(np.full(n + 1, block)), "text_key": pa.concat_arrays([keys, pa.nulls(1, keys.type)]),
        **{c: pa.array([*found[c].tolist(), None], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")},
        "groups_sha256": pa.array([*digests, None], pa.string()),
        "places": _lists(pa.array(place.astype(np.int32)), owner, n + 1),
        "times": _lists(pa.array(times.astype(np.int32)), owner, n + 1),
        "pairs": _lists(listed, np.full(len(kinds), n), n + 1)})


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Each distinct text aligned once, in blocks whose last row lists the block's id pairs."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(tokenizer_json, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, _, _ in blocks(batch, size=ALIGNED_BYTES):
                part = batch.slice(start, end - start)
                yield _aligned_block(aligner.align(part.column("text").to_pylist()),
                                     part.column("copies").to_numpy(), part.column("text_key"), block)
                block += 1

    texts = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.withColumn("text_key", F.md5("text")).mapInArrow(align, ALIGNED)


def _block_pairs(aligned: DataFrame) -> DataFrame:
    return aligned.filter("text_key IS NULL").select("block", F.posexplode("pairs").alias("place", "pair")).select(
        "block", "place", "pair.*")


def token_pairs(aligned: DataFrame) -> DataFrame:
    """How often ids are linked over all texts: (a, b, n, best); best marks the most frequent ones of each b."""
    pairs = materialize(_block_pairs(aligned).groupBy("a", "b").agg(F.sum("n").alias("n")), "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _sum_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of a block's pairs over the links of each text."""
    count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    place = pairs.column("place").to_numpy()
    count[place], best[place] = pairs.column("n").to_numpy(), pairs.column("best").to_numpy().astype(np.int64)
    sizes = pc.list_value_length(texts.column("places")).to_numpy()
    ends = np.cumsum(sizes)
    places, times = (pc.list_flatten(texts.column(c)).to_numpy() for c in ("places", "times"))

    def total(values: np.ndarray) -> pa.Array:
        sums = np.append(0, np.cumsum(values[places] * times))
        return pa.array(sums[ends] - sums[ends - sizes])

    columns = {c: texts.column(c) for c in ("text_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
    columns |= {"n_best": total(best), "count_sum": total(count)}
    return pa.table({name.split(" ")[0]: columns[name.split(" ")[0]] for name in MEASURED.split(", ")})


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row per row of ``docs``: doc_id, numbers of tokens, groups and links, how many links are
    the most frequent ones of their b id, the summed counts of all links, and a digest of the groups."""
    aligned = materialize(align_texts(docs, tokenizer_json, piece_model), "aligned-texts")
    pairs = materialize(token_pairs(aligned), "ranked-pairs")
    own = _block_pairs(aligned).drop("n").join(pairs, ["a", "b"]).select(
        F.col("block").alias("pairs_of"), "place", "n", "best")
    measured = materialize(aligned.filter("text_key IS NOT NULL").drop("pairs").groupBy("block").cogroup(
        own.groupBy("pairs_of")).applyInArrow(_sum_up, MEASURED), "text-measures")
    found = docs.select("doc_id", F.md5("text").alias("text_key")).join(measured, "text_key", "left")
    return found.drop("text_key").fillna(0, [c for c in measured.columns if c.startswith(("n_", "count_"))]).fillna(
        "", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenizer cut each document."""
    return align_documents(load(spark, folder, "documents").select("doc_id", "text"),
                           read_tokenizer(default_tokenizer()), read_pieces(default_piece_model()))
