"""Benchmark passages in documents, against a search that tries every window at every place."""

import hashlib
import random
import re

import pytest

from churnscope.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id int, text string, note string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items, window=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - window, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + window]), set()).update(() if item is None else {str(item)})
    out = []
    for doc_id, text in rows:
        w, hit, ids = words(text), set(), set()
        for k in range(len(w)):
            for n in {len(p) for p in windows}:
                if k + n <= len(w) and tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids |= windows[tuple(w[k : k + n])]
        out.append((doc_id, len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def made_up_tables(seed=3, items=30, docs=120):
    draw = random.Random(seed)
    vocabulary = ["a", "x", "of", "the", "Énorme", "naïve", "42", "longerword", "日本", "it", "THE", "q7"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "--", "' "]) for _ in range(n))
    benchmark = [(k, text(draw.choice([1, 3, 9, 10, 11, 40]) if k > 4 else 25)) for k in range(items)]
    benchmark += [(3, benchmark[0][1]), (None, text(15)), (90, ""), (91, None), (92, "?!"), benchmark[1]]
    rows = []
    for k in range(docs):
        body = text(draw.choice([0, 2, 30, 300]))
        if k % 3 == 0:
            body += (draw.choice(benchmark)[1] or "").upper().replace("É", "É") + text(4)
        rows.append((k, body))
    return rows + [(500, None), (501, ""), (502, " " * 5000), (503, "x" * 200_000), (504, text(20_000))], benchmark


@pytest.mark.parametrize("part_bytes", [contamination.BENCHMARK_BYTES, 1500])
def test_finds_what_a_plain_search_finds(spark, documents, part_bytes):
    rows, items = made_up_tables()
    docs = documents([(*r, "en", "web") for r in rows])
    benchmark = spark.createDataFrame([(*i, "clash") for i in items], ITEMS)
    found = contamination.find_passages(docs, benchmark, "lang", benchmark_bytes=part_bytes).collect()
    digest = lambda ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    got = sorted(((r.doc_id, r.n_words, len(r.hits), len(r["items"]), digest(r["items"]), bool(r.hits)) for r in found), key=str)
    assert got == brute_force(rows, items)


def test_digests_and_short_windows(spark, documents):
    rows, items = made_up_tables(seed=8)
    items = [i for i in items if len(words(i[1])) != 1]
    benchmark = spark.createDataFrame([(*i, "clash") for i in items], ITEMS)
    got = contamination.contaminated_documents(documents([(*r, "en", "web") for r in rows]), benchmark, window=4)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, items, 4)


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], ITEMS)
    got = contamination.contaminated_documents(documents(["some words here"]), benchmark).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in got] == [(3, 0, False)]
    assert contamination.contaminated_documents(documents([]), benchmark).count() == 0
