import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnscope.llm import perplexity


def test_probabilities_sum_to_one_and_prefer_what_was_seen():
    rng = np.random.default_rng(3)
    counts = np.zeros(perplexity.SYMBOLS**perplexity.TABLE_ORDER, np.int64)
    np.add.at(counts, rng.zipf(1.3, 50_000) % len(counts), 1)
    probabilities = perplexity.kneser_ney(counts).reshape(-1, perplexity.SYMBOLS)
    assert np.allclose(probabilities.sum(1), 1)
    assert probabilities.reshape(-1)[counts.argmax()] > 0.3
    assert np.allclose(perplexity.kneser_ney(np.zeros_like(counts)), 1 / perplexity.SYMBOLS)


def test_grams_stay_inside_their_text():
    texts = [b"\1\2\3", b"", b"\4", b"\5\6\7\7\10\11\12"]
    assert perplexity._grams(texts).tolist() == [g for t in texts if t for g in perplexity._grams([t])]
    grams, at = perplexity._distinct(texts * 3)
    assert grams[at].tolist() == perplexity._grams(texts * 3).tolist() and (np.diff(grams) > 0).all()


def plain_perplexity(text, trusted):
    """The same model from dictionaries of all n-grams, one symbol at a time."""
    size = perplexity.ORDER
    padded = lambda t: perplexity._START + t.encode().translate(perplexity._TO_SYMBOL)
    runs = lambda t: [padded(t)[i : i + size] for i in range(len(t.encode()))]
    levels = [Counter(g for t in trusted for g in runs(t))]
    for _ in range(size - 1):
        levels.append(Counter(g[1:] for g in levels[-1]))
    contexts = [defaultdict(list) for _ in levels]
    cuts = []
    for level, context in zip(levels, contexts):
        for gram, n in level.items():
            context[gram[:-1]].append(n)
        n = [sum(v == k for v in level.values()) for k in (1, 2, 3, 4)]
        rate = n[0] / max(n[0] + 2 * n[1], 1)
        cuts.append([0, *(min(max(k - (k + 1) * rate * n[k] / max(n[k - 1], 1), 0.1), k) for k in (1, 2, 3))])

    def chance(gram):
        if not gram:
            return 1 / perplexity.SYMBOLS
        at = size - len(gram)
        n, seen, lower = levels[at][gram], contexts[at][gram[:-1]], chance(gram[1:])
        return (n - cuts[at][min(n, 3)] + sum(cuts[at][min(v, 3)] for v in seen) * lower) / sum(seen) if seen else lower

    found = runs(text)
    return math.exp(-sum(math.log(chance(g)) for g in found) / len(found))


def test_shards_score_like_a_model_in_one_piece(spark, documents):
    rng = random.Random(8)
    words = "Rain fell, on the 3 old roofs; über Nacht (again) and\nagain while nobody's dog slept".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    trusted = spark.createDataFrame([(i,) for i in [*range(25), 999]], "doc_id long")
    got = {r.doc_id: r.perplexity for r in perplexity.perplexities(documents(texts), trusted).collect()}
    assert len(got) == 40
    for i in (0, 7, 24, 25, 33, 39):
        assert got[i] == pytest.approx(plain_perplexity(texts[i], texts[:25]), rel=2e-3)


def test_trusted_documents_score_as_if_they_were_unknown(spark, documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("etaoinshrdlucmfwyp", k=rng.randrange(3, 9)))
    docs = documents([" ".join(word() for _ in range(80)) for _ in range(240)])  # hardly a word occurs twice
    known = lambda ids: spark.createDataFrame([(i, 1, 0) for i in ids], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in perplexity.classify(docs, known(range(120))).collect()}
    assert sum(got[i].kept for i in range(120, 240)) >= 110
    without = {r.doc_id: r.perplexity for r in perplexity.classify(docs, known(range(1, 120))).collect()}
    assert without[0] == pytest.approx(got[0].perplexity, rel=1e-6)


def test_held_out_documents_are_told_from_noise(spark, documents):
    rng = random.Random(4)
    words = "the house by river was old and its garden had many trees that children liked to climb".split()
    prose = lambda: " ".join(rng.choices(words, k=80)) + "."
    noise = lambda: "".join(rng.choices("qxz#%&0123KJW~^ ", k=400))
    rows = [(i, prose(), "en", "web") for i in range(400)] + [(1000 + i, noise(), "en", "web") for i in range(30)]
    rows += [(2000, None, "en", "web"), (2001, "", None, None), (2002, prose(), None, "web"), (2003, noise() * 300, "fr", "web"), (2002, rows[0][1], None, "web")]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)] + [(1000, 0, 0), (1001, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in perplexity.classify(documents(rows), labels).collect()}
    assert sum(got[i].kept for i in range(300, 400)) >= 97
    assert not any(got[1000 + i].kept for i in range(30)) and not got[2003].kept
    assert got[2002].kept and not got[2000].kept and got[2001].perplexity is None
    untaught = perplexity.classify(documents(rows), labels.limit(0)).collect()
    assert len(untaught) == len(rows) and sum(r.kept for r in untaught) == len(rows) - 2
    assert untaught[0].perplexity is None or untaught[0].perplexity == pytest.approx(perplexity.SYMBOLS, rel=0.01)
    assert perplexity.classify(documents(rows).limit(0), labels).count() == 0
