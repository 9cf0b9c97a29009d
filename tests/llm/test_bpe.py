import hashlib
import random

import numpy as np
import pytest
import tiktoken

from churnscope.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def plain(ranks):
    import base64

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_tree_matches_one_pass_wherever_the_halves_fall(ranks, plain, monkeypatch):
    monkeypatch.setattr(bpe, "LEAF_CHARS", 5)
    coder, rng = bpe.ByteBpe(ranks), random.Random(1)
    pieces = ["we're", " ", "  ", "\n", "\t", "é", "naïve", "日本語", "123", "!!", "'", "'s", " ", "\x1f", " ", "x" * 9, "<|endoftext|>", "🙂", " a"]
    for _ in range(1500):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        ids = coder.encode(text)
        assert ids == plain.encode_ordinary(text), repr(text)
        assert coder.decode(ids) == text.encode()


def test_digests_of_whole_texts(spark, documents, ranks, plain):
    texts = ["Hello there, it's 9:30.\n\n  Ok", None, "", "ab " * 60_000, "z" * 70_001, "Hello there, it's 9:30.\n\n  Ok"]
    got = {r.doc_id: r for r in bpe.round_trip_digests(documents(texts), ranks).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert [r.ids for r in bpe.encode_documents(documents(["it's"]), ranks).collect()] == [plain.encode_ordinary("it's")]
    assert bpe.round_trip_digests(documents(texts).limit(0), ranks).count() == 0


def test_repeated_rows_are_encoded_once_each_with_their_columns(documents, ranks, plain):
    rows = [(1, "one two", "en", "web"), (1, "one two", "en", "web"), (2, None, None, "book")]
    got = sorted(tuple(r) for r in bpe.encode_documents(documents(rows), ranks, "source").collect())
    ids = plain.encode_ordinary("one two")
    assert got == [(1, "web", ids), (1, "web", ids), (2, "book", [])]


def test_long_white_space(ranks, plain):
    coder = bpe.ByteBpe(ranks)
    for text in (" " * 5000 + "x", "a" + "\n" * 5000 + "b", "a" + " \n" * 3000, "a" + "\t" * 4096 + " b", "\x1c" * 5000 + " z"):
        assert coder.encode(text) == plain.encode_ordinary(text)
    for text in (" " * 2_000_000 + "x", "\n" * 2_000_000):  # too long for the library's pattern
        assert coder.decode(coder.encode(text)) == text.encode()
