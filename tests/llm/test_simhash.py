import random
import re

import pytest
import xxhash

from churnscope.llm import simhash
from churnscope.llm.simhash import near_duplicates


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_pairs(marks):
    """Smallest id reachable over pairs at two or fewer differing bits."""
    label = dict.fromkeys(marks)
    for start in sorted(marks):
        stack = [start] if label[start] is None else []
        while stack:
            node = stack.pop()
            if label[node] is None:
                label[node] = start
                stack += [k for k in marks if label[k] is None and (marks[k] ^ marks[node]).bit_count() <= 2]
    return label


def test_groups_match_comparing_all_pairs(spark, documents):
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = []
    for _ in range(60):
        words = list(base)
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{rng.randrange(400)}" for _ in range(40)) for _ in range(40)]
    texts += [None, "", " \n\t ", "One", "one", "two words", "Two  WORDS", "É é", texts[0], texts[0], "x " * 70_000]
    got = near_duplicates(documents(texts)).collect()
    marks = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{m:016x}" for i, m in marks.items()}
    assert {r.doc_id: r.component_id for r in got} == groups_by_pairs(marks)


@pytest.mark.parametrize("pairwise", [1, 8, 64])
def test_links_are_all_near_pairs_of_crowded_groups(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)  # small: variants are cut down to the last segments
    rng = random.Random(9)
    centers = [rng.getrandbits(64), 0, (1 << 64) - 1]
    marks = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centers for _ in range(150)}
    marks |= {centers[0] ^ (low << 20) for low in range(64)}
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    links = simhash.near_fingerprints(spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")).collect()
    near = {tuple(sorted((signed(a), signed(b)))) for a in marks for b in marks if 0 < (a ^ b).bit_count() <= 2}
    assert {tuple(r) for r in links} == near


def test_repeated_rows_and_missing_ids(spark, documents):
    rows = [(5, "a b c d", None, None), (5, "a b c d", None, None), (None, "a b c d", "en", "web")]
    got = near_duplicates(documents(rows)).collect()
    assert len(got) == 3 and {r.component_id for r in got} == {5}
    assert near_duplicates(documents(rows).limit(0)).count() == 0
