"""Unigram token counts against a search over every way to cut a word.  All texts are made up."""

import random

from tonecraft.llm import token_counts
from tonecraft.llm.token_counts import WORD_MARK, WordTrie

SCORES = {WORD_MARK: -3.0, "a": -2.0, "b": -2.5, "ab": -2.7, "aba": -4.0, "ba": -3.1, WORD_MARK + "a": -3.5, "bab": -9.0}


def best_cut(word, byte_score):
    """Score and minus the tokens of the best cut, trying all of them."""
    if not word:
        return (0.0, 0)
    cuts = []
    for end in range(1, len(word) + 1):
        piece = word[:end]
        score, tokens = best_cut(word[end:], byte_score)
        if piece in SCORES:
            cuts.append((score + SCORES[piece], tokens - 1))
        if end == 1:
            size = len(piece.encode())
            cuts.append((score + size * byte_score, tokens - size))
    return max(cuts, key=lambda c: (round(c[0], 9), c[1]))


def test_counts_equal_every_cut():
    rng, trie = random.Random(1), WordTrie(SCORES)
    for _ in range(400):
        word = WORD_MARK + "".join(rng.choice("aabbé") for _ in range(rng.randrange(1, 9)))
        assert trie.count(word) == -best_cut(word, trie.byte_score)[1], word


def test_deep_words_and_full_tries_count_alike(monkeypatch):
    texts = ["abab " * 30, "ab" * 500 + " " + "ab" * 500, "", "é a", "▁a a", "aab " * 4]
    want = [WordTrie(SCORES).count_text(t) for t in texts]
    assert want[1][0] == 2 and want[2] == (0, 0)
    monkeypatch.setattr(token_counts, "TRIE_DEPTH", 3)
    monkeypatch.setattr(token_counts, "TRIE_NODES", 5)
    trie = WordTrie(SCORES)
    assert [trie.count_text(t) for t in texts] == want


def test_documents(spark):
    scores = token_counts.read_vocabulary(token_counts.default_vocabulary())
    docs = spark.createDataFrame([(1, "the house of the house", 0), (2, None, 0), (2, "", 0), (None, "x" * 5000, 0)],
                                 "doc_id long, text string, n_tokens long")
    rows = {(r.doc_id, r.n_words): r.n_tokens for r in token_counts.count_tokens(docs, scores).collect()}
    assert rows[1, 5] == 5
    assert rows[2, 0] == 0
    assert 0 < rows[None, 1] <= 5001
    assert token_counts.count_tokens(docs.limit(0), scores).count() == 0
