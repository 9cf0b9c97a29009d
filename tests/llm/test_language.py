import random

from churnscope.llm import language

WORDS = {
    "en": "the of and that with from this have which would there their about other water house green night".split(),
    "de": "der die und nicht mit sich auf werden eine Haus über schön grün Nacht Wasser zwischen müssen".split(),
    "fr": "les des est dans pour que une avec être même maison eau nuit où déjà très château".split(),
}


def speech(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_held_out_accuracy_mixtures_and_texts_without_letters(spark, documents):
    rng = random.Random(2)
    train = [(i, speech(rng, lang, 40), lang, "web") for i, lang in enumerate(list(WORDS) * 20)] + [(900, None, "en", "web"), (901, "text", None, "web")]
    model = language.fit(documents(train))
    assert model.languages == sorted(WORDS)
    asked = [(i, speech(rng, lang, 25), None, None) for i, lang in enumerate(list(WORDS) * 10)]
    asked += [(100, speech(rng, "en", 60) + " " + speech(rng, "de", 30), None, None), (101, None, "en", "web"), (102, "", "en", "web"), (103, "123 -- !?", "en", "web"), (104, "the water " * 40_000, None, None)]
    got = {r.doc_id: r for r in language.identify(documents(asked), model).collect()}
    assert all(got[i].lang_pred == lang for i, lang in enumerate(list(WORDS) * 10))
    assert got[100].lang_pred == "en" and got[100].n_languages == 2 and 0.55 < got[100].score < 0.8
    assert all((got[i].lang_pred, got[i].score, got[i].n_languages) == ("und", 0.0, 0) for i in (101, 102, 103))
    assert got[104].lang_pred == "en" and len(got) == len(asked)


def test_no_labelled_rows(spark, documents):
    model = language.fit(documents(["text"]).limit(0))
    assert language.identify(documents(["text"]), model).first().lang_pred == "und"
