import hashlib
import random

import numpy as np
import pytest

from churnscope.llm import substring


def plain_removal(rows, window):
    """Removed words and digest per row, by looking up every window."""
    words = [(row[0], (row[1] or "").encode().split()) for row in rows]
    first = {}
    late = float("inf")
    for doc_id, ws in words:
        for i in range(len(ws) - window + 1):
            key = tuple(ws[i : i + window])
            first[key] = min(first.get(key, late), late if doc_id is None else doc_id)
    for doc_id, ws in words:
        gone = set()
        for i in range(len(ws) - window + 1):
            if first[tuple(ws[i : i + window])] < (late if doc_id is None else doc_id):
                gone |= set(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(ws) if i not in gone)
        yield doc_id, len(ws), len(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("window, counters", [(3, 3), (13, 3), (3, 0)])
def test_removal_matches_looking_up_every_window(spark, documents, monkeypatch, window, counters):
    monkeypatch.setattr(substring, "COUNTERS_PER_BYTE", counters)  # a crowded sketch may only cost time
    rng = random.Random(window)
    passages = [" ".join(f"p{k}w{i}" for i in range(rng.randrange(10, 40))) for k in range(6)]
    rows = []
    for doc_id in range(120):
        parts = [" ".join(f"v{rng.randrange(60)}" for _ in range(rng.randrange(30))) for _ in range(3)]
        rows.append((doc_id * 3, (rng.choice(passages) + "\t").join(parts), "en", "web"))
    rows += [(500, None, "en", "web"), (501, "", None, None), (502, rows[5][1], "en", "web"), (502, rows[5][1], "en", "web"), (None, rows[7][1], "en", "web")]
    rows += [(600, "a b " * 20_000, "en", "web"), (601, "a b " * 200, "en", "web"), (1, "É é É", "en", "web")]
    got = substring.remove_repeats(documents(rows), window=window).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(plain_removal(rows, window), key=key)


def test_small_blocks_and_empty_table(spark, documents):
    texts = ["one two three four five six"] * 5 + ["nothing shared at all in this one"]
    got = substring.remove_repeats(documents(texts), window=3, block_bytes=1)
    assert sorted((r.doc_id, r.n_removed) for r in got.collect()) == [(0, 0), (1, 6), (2, 6), (3, 6), (4, 6), (5, 0)]
    assert substring.remove_repeats(documents(texts).limit(0)).count() == 0


def test_windows_with_half_a_hash_in_common_stay_apart():
    same, others = np.array([5, 5, 5, 9], np.uint64), np.array([1, 1, 2, 2], np.uint64)
    assert substring._starts(same, others).tolist() == [0, 2, 3]
    assert substring._starts(same[:0], others[:0]).tolist() == []
