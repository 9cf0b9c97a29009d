"""Phrase mining against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm import collocations


def brute_force(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3, 4):
                f[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                covered |= {q for k in range(len(p) - size + 1) if 100 * a >= 80 * count[q := p[k : k + size]]}
        found = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows(seed=2, n=300):
    draw = random.Random(seed)
    common = ["the", "of", "The", "new", "york", "city", "straße", "ÉCOLE", "a\x0bb", "x y", "q"]
    rare = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(n):
        words = [draw.choice(common if draw.random() < 0.8 else rare) for _ in range(draw.randint(0, 60))]
        text = "".join(w + draw.choice([" "] * 9 + ["\t", "  ", ", ", ".", "\n", "; "]) for w in words)
        rows.append((text + draw.choice(["", "new york city hall", "machine learning"]), draw.choice(["en", "en", "en", "de", None, "und"])))
    return rows + [("machine learning " * 400, "en"), ("solo", "xx"), ("", "yy"), (None, "en"), (" .,; ", None)]


@pytest.mark.parametrize("least,top,block_bytes", [(5, 2000, 1 << 24), (3, 25, 100)])
def test_matches_plain_counting(documents, least, top, block_bytes):
    rows = made_up_rows()
    docs = documents([(k, text, lang, "web") for k, (text, lang) in enumerate(rows)])
    got = collocations.mine(docs, least, top, block_bytes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, least, top)


def test_states_shared_by_batches_add_up():
    draw = np.random.default_rng(4)
    words = np.sort(draw.integers(1, 4, (400, 4)), axis=0)
    words = words[np.lexsort(words.T[::-1])]
    head, tail, n = words[:, 0] << 32 | words[:, 1], words[:, 2] << 32 | words[:, 3], draw.integers(1, 9, 400)
    batches = [pa.record_batch([pa.array(c[k : k + 37]) for c in (head, tail, n)], ["head", "tail", "n"]) for k in range(0, 400, 37)]
    found, wanted = Counter(), Counter()
    for batch in collocations._common_states(iter(batches), 50):
        for h, t, m in zip(*(c.to_pylist() for c in batch.columns)):
            found[h, t] += m
    for h, t, m in zip(head.tolist(), tail.tolist(), n.tolist()):
        for key in ((h, 0), (h, t >> 32 << 32), (h, t)):
            wanted[key] += m
    assert {k: v for k, v in found.items() if v >= 50} == {k: v for k, v in wanted.items() if v >= 50}


def test_empty_table(documents):
    assert collocations.mine(documents([])).count() == 0
