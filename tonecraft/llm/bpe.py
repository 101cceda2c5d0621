"""Byte-level BPE encoding and decoding over a table of distinct words.

Encoding splits every text into words (the tokenizer's own split rule), counts
the distinct words of the whole corpus, and encodes each word of the resulting
table once.  Words are skewed: a table of bounded size covers nearly all
occurrences, so it is sent to every task and the ids are joined back there, by
position, without shuffling one row per word.  The rare rest of the words is
encoded where it occurs, once per task.  Decoding joins each id with its piece
and rebuilds the text from the pieces.

Tokenizers are read from a ``tokenizers`` JSON file, never trained; ids have to
follow the order of the merges, as they do in byte-level vocabularies.  A null
text counts as empty and has no ids.  Text that spells an added token, such as
an end-of-text mark, becomes that token's id, as in the tokenizers library.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.tables import materialize
from tonecraft.llm.text_blocks import blocks
from tonecraft.tables import load

# The split rule of byte-level BPE: letters, English clitics, digits or other
# symbols, all but the clitics with one leading space at most, then white space.
WORD_PATTERN = r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words of the table that every task holds (about 25 MB in memory).
TABLE_WORDS = 100_000
# Words that a task counts, or encodes itself, before it starts anew.
TASK_WORDS = 150_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, which is small and travels to the tasks."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    settings = json.loads(text)
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]):
        raise ValueError("added tokens that take in neighbouring text are not supported")
    vocabulary = settings["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in settings["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids have to follow the order of the merges")
    return text


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordSplitter:
    """Splits texts into words, keeping added tokens whole."""

    def __init__(self, tokenizer_json: str) -> None:
        self.words = regex.compile(WORD_PATTERN)
        self.added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        # Without added tokens the list is empty and this pattern stays unused.
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def __call__(self, text: str) -> list[str]:
        if not any(mark in text for mark in self.added):
            return self.words.findall(text)
        out = []
        for i, part in enumerate(self.marks.split(text)):
            out += [part] if i % 2 else self.words.findall(part)
        return out


class WordTable:
    """Encoded words of one task: the shared table and what the task adds."""

    def __init__(self, tokenizer_json: str, shared: dict[str, bytes]) -> None:
        settings, pieces = json.loads(tokenizer_json), piece_table(tokenizer_json)
        ranks = {pieces[i]: i for i in settings["model"]["vocab"].values()}
        self.encoding = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.shared = shared | {t["content"]: _as_bytes([t["id"]]) for t in settings["added_tokens"]}
        self.known = dict(self.shared)

    def encode(self, word: str) -> bytes:
        """A word's ids as the bytes of 32-bit integers."""
        return self.shared.get(word) or _as_bytes(self.encoding.encode_ordinary(word))

    def lookup(self, words: list[str]) -> bytes:
        """The ids of a text, given as its words."""
        if len(self.known) > len(self.shared) + TASK_WORDS:
            self.known = dict(self.shared)
        found = list(map(self.known.get, words))
        if None in found:
            for word in {w for w, ids in zip(words, found, strict=True) if ids is None}:
                self.known[word] = self.encode(word)
            found = map(self.known.get, words)
        return b"".join(found)


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def count_words(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """How often each distinct word occurs in all texts: (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = WordSplitter(tokenizer_json), Counter()
        for batch in batches:
            for start, end, _, _ in blocks(batch):
                for text in batch.column("text").slice(start, end - start).to_pylist():
                    counts.update(split(text or ""))
                if len(counts) > TASK_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words, at most ``most`` of them, cut at a power of a count."""
    size = F.floor(F.log2("n") * 8)
    left, least = most, 0
    for level, n in counts.groupBy(size.alias("level")).count().orderBy(F.desc("level")).collect():
        if n > left:
            least = level + 1
            break
        left -= n
    return counts.filter(size >= least).select("word")


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The token ids of every text: doc_id and ids, one row per row of ``docs``."""
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(tokenizer_json, {})
        for batch in batches:
            ids = [table.encode(w) for w in batch.column("word").to_pylist()]
            yield pa.record_batch({"word": batch.column("word"), "ids": pa.array(ids, pa.binary())})

    counts = materialize(count_words(docs, tokenizer_json), "word-counts")
    encoded = frequent_words(counts, TABLE_WORDS).mapInArrow(encode_words, "word string, ids binary")
    shared = docs.sparkSession.sparkContext.broadcast(dict(encoded.toLocalIterator()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, table = WordSplitter(tokenizer_json), WordTable(tokenizer_json, shared.value)
        for batch in batches:
            for start, end, _, _ in blocks(batch):
                texts = batch.column("text").slice(start, end - start).to_pylist()
                ids = [table.lookup(split(t or "")) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "ids": pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(look_up, f"doc_id {kind}, ids array<int>")


def piece_table(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write a byte as a printable character: itself where
    it is one in Latin-1, else the next character from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    settings = json.loads(tokenizer_json)
    vocabulary = settings["model"]["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        known = all(c in byte_of for c in piece)
        pieces[i] = bytes(byte_of[c] for c in piece) if known else piece.encode()
    return pieces


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """The text that each row's ids stand for: all columns, and ``decoded``.

    The pieces are an array, so an id finds its piece by place.  They are joined
    as hexadecimal digits, because a piece may hold part of a character.  Bytes
    that are not valid UTF-8 become U+FFFD.  Null ids give an empty text.
    """
    pieces = F.split(F.lit(",".join(p.hex() for p in piece_table(tokenizer_json))), ",")
    digits = F.array_join(F.transform("ids", lambda i: F.get(pieces, i)), "")
    text = F.make_valid_utf8(F.unhex(digits).cast("string"))
    return encoded.withColumn("decoded", F.coalesce(text, F.lit("")))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """For each document: its number of tokens, and digests of its ids and of the text they decode to."""
    tokenizer = read_tokenizer(tokenizer_path or default_tokenizer())
    rows = decode(encode(load(spark, folder, "documents"), tokenizer), tokenizer)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
