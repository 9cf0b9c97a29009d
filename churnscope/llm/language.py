"""Language identification of documents that may mix several languages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, functions as F

BINS = 1 << 15
#: Labelled documents per language that the n-gram tables are fitted on.
DOCS_PER_LANGUAGE = 1_000
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_SPACE = 32
#: ASCII bytes that are no letters count as space; bytes of other scripts stay.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256))
_CHUNK_BYTES = 1 << 20
_STEPS = 12
_NOISE = 1e-3


class LanguageModel(NamedTuple):
    """Learned languages and the log probability of each hashed n-gram in each of them."""

    languages: list[str]
    log_prob: np.ndarray  # languages x BINS


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(_LETTERS_ONLY)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashed byte trigram around every position but the first and last."""
    wide = data.astype(np.uint32)
    code = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit n-gram tables on the columns doc_id, text and lang of labelled documents.

    At most `docs_per_language` documents of a language are used, picked by a hash of doc_id.
    Rows without text or lang are skipped.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang").withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(b" " + _letters(text.as_py()) + b" ", dtype=np.uint8)
                if len(data) > 2:
                    at = totals.setdefault(lang, np.zeros(BINS, dtype=np.int64))
                    at += np.bincount(_grams(data)[data[1:-1] != _SPACE], minlength=BINS)
        for lang, at in totals.items():
            bins = np.flatnonzero(at)
            yield pa.record_batch([pa.array([lang] * len(bins), pa.string()), pa.array(bins), pa.array(at[bins])], ["lang", "gram", "n"])

    counts = (
        usable.join(picked.select("doc_id", "lang").distinct(), ["doc_id", "lang"], "left_semi").select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()  # at most BINS rows a language
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BINS), 0.5)
    table[counts["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int), counts["gram"].to_numpy(int)] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def _mixture(like: np.ndarray, starts: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for all documents at once: proportions and log-likelihood.

    `like` has a row per word, `allowed` a row per document that says which languages may appear.
    """
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(_STEPS):
        joint = like * np.repeat(shares, counts, axis=0)
        shares = np.add.reduceat(joint / joint.sum(1, keepdims=True), starts) / counts[:, None]
    total = (like * np.repeat(shares, counts, axis=0)).sum(1)
    return shares, np.add.reduceat(np.log(total), starts)


def _proportions(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Language proportions of letter-only texts, each with at least one word."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    inner = data[1:-1]
    words = np.flatnonzero((inner != _SPACE) & (data[:-2] == _SPACE))
    like = np.add.reduceat(model.log_prob[:, _grams(data)], words, axis=1).T.astype(np.float64)
    like = np.exp(like - like.max(1, keepdims=True))
    like = (1 - _NOISE) * like / like.sum(1, keepdims=True) + _NOISE / like.shape[1]
    counts = np.diff(np.searchsorted(words, ends), prepend=0)
    starts = np.cumsum(counts) - counts

    single = np.add.reduceat(np.log(like), starts)
    shares = np.eye(like.shape[1])[single.argmax(1)]
    best, penalty = single.max(1), np.log(counts + 1.0)
    # The full mixture bounds every smaller one, so most documents stop at a single language here.
    full, reached = _mixture(like, starts, counts, np.ones_like(shares))
    left = np.flatnonzero(reached - penalty > best)
    if len(left):
        of_word = np.repeat(np.isin(np.arange(len(texts)), left), counts)
        like, counts, order = like[of_word], counts[left], (-full[left]).argsort(1, kind="stable").argsort(1)
        starts = np.cumsum(counts) - counts
        for size in range(2, like.shape[1] + 1):
            tried, reached = _mixture(like, starts, counts, (order < size).astype(float))
            better = reached - (size - 1) * penalty[left] > best[left]
            best[left[better]] = (reached - (size - 1) * penalty[left])[better]
            shares[left[better]] = tried[better]
    return shares


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language of every document: one row per input row.

    Columns: doc_id; lang_pred, the language with the largest share; score, that share (0 to 1);
    n_languages, the number of languages found.  Each word weighs its language by n-gram
    likelihoods, expectation-maximisation turns them into proportions, and a language joins the
    set only if the likelihood it adds exceeds a penalty that grows with the text.  Texts that are
    null or hold no letter give `und`, score 0 and no language, and so does an untrained model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BINS values a language

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores, sizes = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), dtype=np.int32)

            def settle(rows: list[int], texts: list[bytes]) -> None:
                shares = _proportions(texts, model)
                scores[rows] = shares.max(1).clip(0, 1)
                sizes[rows] = (shares > 0.5 / len(model.languages) * _NOISE).sum(1)
                for row, top in zip(rows, shares.argmax(1)):
                    names[row] = model.languages[top]

            rows, texts, held = [], [], 0
            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                if text and model.languages and _LETTER.search(text):
                    rows.append(row)
                    texts.append(_letters(text))
                    held += len(texts[-1])
                    if held >= _CHUNK_BYTES:
                        settle(rows, texts)
                        rows, texts, held = [], [], 0
            if rows:
                settle(rows, texts)
            yield pa.record_batch([batch.column(0), pa.array(names), pa.array(scores), pa.array(sizes)], ["doc_id", "lang_pred", "score", "n_languages"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, lang_pred string, score double, n_languages int"
    )
