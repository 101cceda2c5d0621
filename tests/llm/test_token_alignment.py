"""Token alignment against a plain pass over all pairs of tokens.  All texts are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tonecraft.llm import bpe, token_alignment


@pytest.fixture(scope="module")
def models():
    return bpe.read_tokenizer(bpe.default_tokenizer()), token_alignment.read_pieces(token_alignment.default_piece_model())


def sample_texts():
    rng = random.Random(6)
    parts = ["don't", " ", "  ", "\n\n", "\t", "Ünïcode", "日本語", "12 345", "!?", "🙂", "é", "<|endoftext|>", "</s>", "<s>", "<unk>",
             "<0x41>", "the", " the", " alignment", "\x00", "tokenizers", " ", "ﬁ", "\r\n", "    "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(200)]
    return [*texts, *texts[:20], texts[0], None, None, "", " ", "   ", "has ▁ a mark", "word " * 20_000, "a" * 20_000, " \n" * 5_000]


def ends_of(pieces):
    at, out = 0, []
    for piece in pieces:
        out.append((at, at + len(piece)))
        at += len(piece)
    return out


def expected(texts, tokenizer_json, piece_model):
    """Tokens from the libraries, links by comparing byte ranges, groups by common ends."""
    library, model = Tokenizer.from_str(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    library.encode_special_tokens = True
    a_pieces = bpe.piece_table(tokenizer_json)
    b_piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_pieces[i] for i in a) != whole or b"".join(map(b_piece, b)) != whole:
            a, b = [], []
        a_ends, b_ends = ends_of(a_pieces[i] for i in a), ends_of(map(b_piece, b))
        links, first = [], 0
        for i, (start, end) in enumerate(a_ends):
            while b_ends[first][1] <= start:
                first += 1
            j = first
            while j < len(b_ends) and b_ends[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        groups = defaultdict(lambda: ([], []))
        common = sorted({e for _, e in a_ends} & {e for _, e in b_ends})
        for side, (ids, ends) in enumerate(((a, a_ends), (b, b_ends))):
            group = 0
            for i, (_, end) in zip(ids, ends, strict=True):
                while common[group] < end:
                    group += 1
                groups[group][side].append(str(i))
        written = ";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items()))
        counts.update(links)
        rows.append((len(a), len(b), len(common), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, groups, links, digest in rows]


def test_measures_equal_a_plain_pass(spark, models, monkeypatch):
    monkeypatch.setattr(token_alignment, "ALIGNED_BYTES", 2_000)  # so that pairs meet over many blocks
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, text_key string").repartition(3)
    want = expected(texts, *models)
    rows = token_alignment.align_documents(docs, *models).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want[r.doc_id], texts[r.doc_id]


def test_words_encode_as_the_whole_text_does(models):
    encode, texts = token_alignment.PieceEncoder(models[1]), sample_texts()
    for text in filter(None, texts):
        if "▁" not in text:
            assert encode(" " + text) == b"".join(i.to_bytes(4, "little") for i in encode.model.encode(text)), text[:80]


def test_empty_and_textless_tables(spark, models):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, None)], "doc_id long, text string")
    assert {(r.n_a, r.count_sum, r.groups_sha256) for r in token_alignment.align_documents(docs, *models).collect()} == {(0, 0, "")}
    assert token_alignment.align_documents(docs.limit(0), *models).count() == 0
