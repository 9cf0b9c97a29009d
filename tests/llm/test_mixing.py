import pytest
from pyspark.sql import functions as F

from churnscope.llm import mixing


def test_shortages_go_to_siblings_before_ancestors(spark):
    supply = spark.createDataFrame(
        [("long", "en", "a", 100), ("long", "en", "b", 10), ("long", "de", "a", 400), ("short", "en", "a", 1000), ("short", None, None, 1000)],
        "domain string, lang string, source string, n_tokens long",
    )
    budgets = mixing.leaf_budgets(supply, 0.4, 1, {"domain": {"long": 1, "short": 1}})
    got = {(r.domain, r.lang, r.source): r.budget for r in budgets.collect()}
    # 502 tokens a domain; English in the long one holds only 110 of its 251, so German takes the rest.
    assert got == pytest.approx({("long", "en", "a"): 100, ("long", "en", "b"): 10, ("long", "de", "a"): 392, ("short", "en", "a"): 502 / 2, ("short", None, None): 502 / 2})


def test_a_family_short_of_tokens_passes_the_rest_on(spark):
    supply = spark.createDataFrame([("long", "en", "a", 50), ("short", "en", "a", 950)], "domain string, lang string, source string, n_tokens long")
    got = {r.domain: r.budget for r in mixing.leaf_budgets(supply, 0.5, 2, {}).collect()}
    assert got == pytest.approx({"long": 100, "short": 400})
    got = {r.domain: r.budget for r in mixing.leaf_budgets(supply, 0.5, 2, {"domain": {"long": 0}}).collect()}
    assert got == pytest.approx({"long": 0, "short": 500})


def test_mix_meets_budgets_within_a_document_and_repeats_by_seed(spark, documents):
    rows = [(i, "word " * (5 + i % 7), "en", "big") for i in range(600)] + [(1000 + i, "word " * 9, "de", "small") for i in range(20)]
    rows += [(2000, None, "en", "big"), (2001, "", None, None), (2002, "a b", None, None), (2002, "a b", None, None)]
    docs = documents(rows)
    got = mixing.mix(docs, share=0.5, max_epochs=3, seed=7).cache()
    held = {r.source: r.t for r in got.groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}
    total = sum(len((r[1] or "").split()) for r in rows)
    assert held[None] == 12 and held["small"] == 540  # three epochs of all they have
    assert 0 <= held["big"] - (0.5 * total - 552) < 12
    again = mixing.mix(docs.repartition(5), share=0.5, max_epochs=3, seed=7)
    assert sorted(map(tuple, got.drop("source", "lang").collect())) == sorted(map(tuple, again.drop("source", "lang").collect()))
    other = mixing.mix(docs, share=0.5, max_epochs=3, seed=8)
    assert {r.doc_id for r in other.collect()} != {r.doc_id for r in got.collect()}
    assert mixing.mix(docs.limit(0)).count() == 0
