import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm import byte_repeats
from churnscope.llm.suffixes import shared_with_previous, suffix_array


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for letters in (b"a", b"ab", b"abc\x00\xff", bytes(range(256))):
        for size in (1, 2, 3, 10, 60, 400):
            for _ in range(12):
                text = bytes(rng.choices(letters, k=size))
                text = (text[: size // 2 + 1] * 2)[:size] if rng.random() < 0.5 else text
                order = suffix_array(np.frombuffer(text, np.uint8)).tolist()
                assert order == sorted(range(size), key=lambda i: text[i:]), text


def test_common_prefixes():
    text = np.frombuffer(b"abcdefghijk-abcdefghijx-abcdefghijk-pad.pad.", np.uint8)
    order = np.array([0, 24, 12], np.int32)
    assert shared_with_previous(text, order, 11).tolist() == [False, True, False]
    assert shared_with_previous(text, order, 10).tolist() == [False, True, True]


def plain_removal(rows, length):
    late = float("inf")
    texts = [(late if r[0] is None else r[0], r[0], (r[1] or "").encode()) for r in rows]
    first = {}
    for order, _, text in texts:
        for i in range(len(text) - length + 1):
            first[text[i : i + length]] = min(first.get(text[i : i + length], (late, late)), (order, i))
    for order, doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < (order, i):
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        yield doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [40, 100])
def test_removal_matches_looking_up_every_string(spark, documents, length):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choices("abcdefgh é日\n", k=n))
    passages = [noise(rng.randrange(60, 400)) for _ in range(8)]
    rows = [(i * 2, noise(rng.randrange(80)) + rng.choice(passages)[rng.randrange(9) :] + noise(rng.randrange(300)), "en", "web") for i in range(120)]
    rows += [(301, None, "en", "web"), (303, "", None, None), (305, rows[9][1], "en", "web"), (None, rows[9][1], "en", "web"), (None, rows[3][1], "en", "web")]
    rows += [(307, "a" * 5000, "en", "web"), (309, "xy" * 3000 + passages[0], "en", "web"), (1, "a" * length, "en", "web"), (3, "a" * (length - 1), "en", "web")]
    got = byte_repeats.remove_repeats(documents(rows), length=length).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(plain_removal(rows, length), key=key)


@pytest.mark.parametrize("crowd", [2, 30])
def test_common_line_between_different_texts(spark, documents, crowd):
    rng = random.Random(crowd)
    noise = lambda n: "".join(rng.choices("abcdefgh é日\n", k=n))
    line, other = noise(300), noise(150)
    rows = [(i, noise(rng.randrange(200)) + (line if i % 3 == 0 else "") + noise(rng.randrange(200)) + (other if i % 5 == 0 else ""), "en", "web") for i in range(300)]
    rows += [(400, rows[0][1], "en", "web"), (400, rows[0][1], "en", "web"), (None, line * 3, "en", "web"), (401, "", "en", "web")]
    got = byte_repeats.remove_repeats(documents(rows), crowd=crowd).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(plain_removal(rows, 100), key=key)


def test_passages_do_not_depend_on_the_order_of_texts():
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh é", k=rng.choice([20, 3_000, 40_000]))) for _ in range(60)]

    def passages(texts):
        block = byte_repeats._read(pa.table({"text": texts}), 100)
        return sorted(block.data[a : a + n + 99] for a, n in zip(block.starts.tolist(), block.counts.tolist()))

    assert passages(texts) == passages(texts[::-1]) == sorted(p for t in texts for p in passages([t]))


def test_rows_that_come_in_another_order_each_time(spark, documents):
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [noise(3_000) for _ in range(40)]
    rows = [(i, "".join(rng.choice(shared)[rng.randrange(900) :] + noise(50) for _ in range(40)), "en", "web") for i in range(300)]
    docs = documents(rows).coalesce(1)

    def shuffled(batches):
        table = pa.Table.from_batches(batches)
        yield from table.take(np.random.default_rng().permutation(len(table))).to_batches()

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = byte_repeats.remove_repeats(docs.mapInArrow(shuffled, docs.schema)).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    plain = byte_repeats.remove_repeats(docs, crowd=2).collect()  # compares every string by itself
    assert sorted(map(tuple, got)) == sorted(map(tuple, plain))


def test_string_hashes_depend_on_the_string_alone():
    data = bytes(random.Random(4).choices(b"ab", k=400)) * 2
    for length in (40, 100):
        hashes = byte_repeats._string_hashes(data, np.arange(len(data) - length + 1), length)
        strings = [data[i : i + length] for i in range(len(data) - length + 1)]
        for half in hashes:
            assert len(set(zip(half.tolist(), strings))) == len(set(half.tolist())) == len(set(strings))


def test_strings_with_half_a_hash_in_common_stay_apart():
    hashes, keys = np.array([[7, 7, 7, 3], [2, 1, 2, 1]], np.uint64), np.array([4, 5, 6, 7])
    first, group, later = byte_repeats._earliest(hashes, keys)
    assert first.tolist() == [3, 1, 0] and group.tolist() == [2, 1, 2, 0] and later.tolist() == [False, False, True, False]


def test_repeated_rows_and_empty_table(spark, documents):
    rows = [(4, "same text " * 30, "en", "web")] * 2
    got = byte_repeats.remove_repeats(documents(rows)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_removal(rows, 100))
    assert byte_repeats.remove_repeats(documents(rows).limit(0)).count() == 0
