import random
from collections import Counter

import corpus_pipeline


def test_null_and_repeated_ids_lose_no_document_and_keep_no_copy(spark, documents, tmp_path):
    rng = random.Random(2)
    words = {
        "en": "the house by river was old and its garden had many trees that children liked to climb".split(),
        "de": "das haus am fluss war alt und sein garten hatte viele baeume auf die kinder gerne kletterten".split(),
    }
    text = lambda lang: " ".join(rng.choices(words[lang], k=60))
    rows = [(i, text(lang := ("en", "de")[i % 2]), lang, "web") for i in range(80)]
    rows += [(None, text("en"), "en", "web") for _ in range(20)] + [(7, text("de"), "de", "web")]
    copied = [(3, rows[3][1], "de", "web")] * 4 + [(None, rows[85][1], "en", "web")] * 2 + [(None, rows[4][1], "en", "web")]
    documents(rows + copied).write.parquet(at := str(tmp_path / "documents"))
    docs = spark.read.parquet(at)

    known = corpus_pipeline.known_language(spark, docs, at)
    assert known.columns == docs.columns and known.count() == len(rows + copied)
    single = corpus_pipeline.one_of_each_group(spark, docs, at)
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter((i, t) for i, t, _, _ in rows)
    single.write.parquet(at := str(tmp_path / "single"))
    mixed = corpus_pipeline.balanced_sources(spark, spark.read.parquet(at), at)
    assert 0.85 * len(rows) <= mixed.count() <= 0.95 * len(rows)
    assert mixed.where("doc_id IS NULL").count() >= 10
