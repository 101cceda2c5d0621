"""BPE encoding against the tokenizers library on whole texts, and exact round trips.  All texts are made up."""

import random
import sys

import pytest
from tokenizers import Tokenizer

from tonecraft.llm import bpe


def sample_texts():
    rng = random.Random(3)
    parts = ["don't", "we'll", " ", "  ", "\n\n", "\t", "Ünïcode", "日本語", "١٢٣", "12 345", "!?", "🙂", "é",
             "<|endoftext|>", "<|endof", "text|>", " ", " ", "\x85", "\x1c", "'S", "''s", "the", " the", "�", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    return [*texts, None, "", " ", "a" * 20_000, " word" * 30_000, "x  <|endoftext|>  y "]


@pytest.fixture(scope="module")
def tokenizer_json():
    return bpe.read_tokenizer(bpe.default_tokenizer())


def test_ids_and_text_equal_the_library(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(bpe, "TABLE_WORDS", 20)  # so that both the table and the rest are used
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = bpe.decode(bpe.encode(docs, tokenizer_json), tokenizer_json).collect()
    library = Tokenizer.from_str(tokenizer_json)
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_every_character_splits_as_in_the_library(tokenizer_json):
    split, table = bpe.WordSplitter(tokenizer_json), bpe.WordTable(tokenizer_json, {})
    library = Tokenizer.from_str(tokenizer_json)
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(characters), 20_000):
        text = "".join(f"a{c}1 {c}{c}!" for c in characters[at:at + 20_000])
        want = library.encode(text, add_special_tokens=False).ids
        assert table.lookup(split(text)) == b"".join(i.to_bytes(4, "little") for i in want), hex(at)


def test_broken_ids_decode_to_replacement_characters(spark, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    ids = library.encode("é日", add_special_tokens=False).ids
    broken = [ids[:-1], ids[1:], [], None]
    rows = bpe.decode(spark.createDataFrame([(i, x) for i, x in enumerate(broken)], "doc_id long, ids array<int>"),
                      tokenizer_json).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [library.decode(x or [], skip_special_tokens=False) for x in broken]


def test_empty_table(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, tokenizer_json), tokenizer_json).count() == 0
