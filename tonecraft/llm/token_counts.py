"""Token counts under a unigram vocabulary, scored over a trie of words.

Each task inserts the distinct words of its texts into one trie.  A node holds
the best score of any way to cut its prefix into pieces, and how many pieces
that takes, so words that begin alike share this work.  The count at a word's
last node is the word's number of tokens, and a text's count is the sum over
its words.  Nothing is shuffled.

Words are the parts of a text between white space, each with the word mark of
the vocabulary in front.  The vocabulary is a given sentencepiece file, never
trained; it lists pieces from frequent to rare, so a piece's log-probability
follows from its place by Zipf's law.  Characters outside the vocabulary cost
one token per UTF-8 byte.  Of equally good cuts the one with fewer pieces counts.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import math
import os
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tonecraft.llm.text_blocks import blocks
from tonecraft.tables import load

WORD_MARK = "▁"
# Nodes and words that a trie keeps before it is begun anew (about 300 MB).
TRIE_NODES = 1_000_000
# Prefixes longer than this are scored but not kept, so a text without white
# space takes no more memory than any other.
TRIE_DEPTH = 64


def read_vocabulary(path: str) -> dict[str, float]:
    """Log-probability of every ordinary piece of a sentencepiece file."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    # The file lists longer pieces in merge order and then the single characters,
    # each most frequent first.  A character is at least as frequent as any piece
    # that holds it, so the two lists are ranked side by side.
    ranked = [(p, rank + 1) for part in (1, 2) for rank, p in enumerate(
        p for p in pieces if min(len(p), 2) == part)]
    total = sum(1 / rank for _, rank in ranked)
    return {p: -math.log(rank * total) for p, rank in ranked}


def default_vocabulary() -> str:
    """The sentencepiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class WordTrie:
    """Unigram forward scores of word prefixes, each computed once."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.states: list[tuple[float, int]] = [(0.0, 0)]  # score, minus the number of pieces
        self.counts: dict[str, int] = {}                   # of whole words

    def _best(self, word: str, end: int, recent: deque[tuple[float, int]]) -> tuple[float, int]:
        """The state of ``word[:end]`` from the states of its shorter prefixes."""
        size = len(word[end - 1].encode("utf-8", "replace"))
        score, pieces = recent[-1]
        best = (score + size * self.byte_score, pieces - size)
        for length in range(1, min(end, self.longest) + 1):
            gain = self.scores.get(word[end - length:end])
            if gain is not None:
                score, pieces = recent[-length]
                best = max(best, (score + gain, pieces - 1))
        return best

    def count(self, word: str) -> int:
        """The number of tokens of one word."""
        node, recent = 0, deque([self.states[0]], maxlen=self.longest)
        for i, character in enumerate(word):
            child = self.children.get((node, character)) if i < TRIE_DEPTH else None
            if child is None:
                state = self._best(word, i + 1, recent)
                if i < TRIE_DEPTH:
                    child = self.children[node, character] = len(self.states)
                    self.states.append(state)
            else:
                state = self.states[child]
            recent.append(state)
            node = child
        return -recent[-1][1]

    def count_text(self, text: str) -> tuple[int, int]:
        """The words and tokens of a text."""
        if len(self.states) + len(self.counts) > TRIE_NODES:
            self.clear()
        n_words = n_tokens = 0
        for word, n in Counter(text.split()).items():
            tokens = self.counts.get(word)
            if tokens is None:
                tokens = self.count(WORD_MARK + word)
                if len(word) < TRIE_DEPTH:
                    self.counts[word] = tokens
            n_words += n
            n_tokens += n * tokens
        return n_words, n_tokens


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Words and tokens of every text: doc_id, n_words and n_tokens, one row per row."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = WordTrie(shared.value)
        for batch in batches:
            for start, end, _, _ in blocks(batch):
                texts = batch.column("text").slice(start, end - start).to_pylist()
                found = [trie.count_text(t or "") for t in texts]
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(start, end - start),
                                       "n_words": pa.array([w for w, _ in found], pa.int64()),
                                       "n_tokens": pa.array([t for _, t in found], pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """How many words and tokens each document has."""
    return count_tokens(load(spark, folder, "documents"), read_vocabulary(vocabulary_path or default_vocabulary()))
