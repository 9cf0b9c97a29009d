import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnscope.llm import quality_rules as rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark, documents):
    rng = random.Random(6)
    bits = ["a", "b", "c", " ", " ", "\n", "\t", "\r", "#", "é", "|", "\x0b", "\xa0", "日", "$", "\x1f", "\\n"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(400)] + [None, "", " ", "x y z " * 30_000, "a b c a b c"]
    got = {r.doc_id: r for r in rules.text_counts(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), repr(text)


@pytest.mark.parametrize("rate, doubt", [(0.05, 0.01), (0.005, 0.05), (0.3, 0.001)])
def test_allowed_rejections_are_the_exact_binomial_bound(spark, rate, doubt):
    sizes = [1, 10, 57, 100, 400, 3000]
    got = spark.createDataFrame([(n,) for n in sizes], "total long").select("total", rules.allowed_rejections("total", rate, doubt).alias("k"))
    for n, k in got.collect():
        chance = lambda i: math.exp(math.log(math.comb(n, i)) + i * math.log(rate) + (n - i) * math.log(1 - rate)) if i <= n else 0
        below = lambda k: sum(map(chance, range(k + 1)))
        assert (k < 0 or below(k) <= doubt) and below(k + 1) > doubt


def test_cutoffs_limit_false_rejections_and_reject_outliers(spark, documents):
    rng = random.Random(8)
    text = lambda marks: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) + " #" * marks
    rows = [(i, text(rng.random() < 0.001), "en", "web") for i in range(1500)] + [(5000 + i, text(40), "en", "web") for i in range(20)]
    rows += [(9000, text(40), None, "web"), (9001, None, "en", "web"), (9002, "short text", "en", "web"), (9003, "a b c " * 40, "en", "web")]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1500)] + [(5000, 0, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in rules.judge(documents(rows), labels).collect()}
    assert sum(not got[i].kept for i in range(1500)) <= 0.02 * 1500
    assert not any(got[5000 + i].kept for i in range(20))
    assert got[9000].kept  # its stratum has no labels, so no cutoff
    assert all(got[i].base_failed and not got[i].kept for i in (9001, 9002, 9003))
    unlabelled = rules.judge(documents(rows), labels.limit(0))
    assert unlabelled.where(F.col("kept") != ~F.col("base_failed")).count() == 0
    assert rules.judge(documents(rows).limit(0), labels).count() == 0


def test_a_few_hundred_good_documents_are_enough_for_a_cutoff(spark, documents):
    rng = random.Random(9)
    text = lambda marks: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) + " #" * marks
    rows = [(i, text(0), ("de", "fr")[i % 2], "web") for i in range(500)] + [(1000 + i, text(40), ("de", "fr")[i % 2], "web") for i in range(20)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(500)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in rules.judge(documents(rows), labels).collect()}
    assert sum(not got[i] for i in range(500)) <= 0.02 * 500
    assert not any(got[1000 + i] for i in range(20))
