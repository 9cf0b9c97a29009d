"""Quality of texts by their perplexity under a Kneser-Ney language model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from churnscope.llm import blocks
from churnscope.session import checkpoint_dir, work_path

ORDER = 6
#: Lengths up to which n-grams are few enough for a table that every shard gets whole.
TABLE_ORDER = 3
BITS = 6
SYMBOLS = 1 << BITS
#: Share of the trusted documents of a language whose perplexity a document must not exceed.
QUANTILE = 0.995
#: Parts of the corpus, each of which is scored by a model of the trusted documents in the others.
FOLDS = 4

GRAMS, SUMMARY, SCORES = 0, 1, 2
_CHUNK_BYTES = 1 << 20


def _symbol(byte: int) -> int:
    """One of 64 symbols for a byte of UTF-8: small letters and common signs apart, the rest in classes."""
    char = chr(byte)
    if byte >= 192:
        return 60 + byte % 4
    if byte >= 128:
        return 44 + (byte - 128) // 4
    if "a" <= char <= "z":
        return 1 + ord(char) - ord("a")
    signs = ".,;:!?'\"-()"
    if char in signs:
        return 32 + signs.index(char)
    return 27 if char.isupper() else 28 if char.isdigit() else {" ": 29, "\n": 30}.get(char, 31 if char.isspace() else 43)


_TO_SYMBOL = bytes(map(_symbol, range(256)))
_START = bytes([_symbol(ord("\n"))]) * (ORDER - 1)


def _grams(texts: list[bytes]) -> np.ndarray:
    """Numbers of the n-grams that end at each symbol of each text; a text starts after line feeds."""
    data = np.frombuffer(b"".join(_START + t for t in texts), np.uint8).astype(np.int64)
    count = len(data) - ORDER + 1
    code = data[:count].copy()
    for k in range(1, ORDER):
        code = code << BITS | data[k : count + k]
    inside = np.ones(count, bool)
    ends = np.cumsum([len(t) + ORDER - 1 for t in texts])[:-1]
    for k in range(1, ORDER):
        inside[ends - k] = False
    return code[inside]


def _distinct(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a block's texts in ascending order, and the one at each symbol."""
    parts, held, size = [], [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _CHUNK_BYTES:
            parts.append(pa.array(_grams(held)))
            held, size = [], 0
    if held:
        parts.append(pa.array(_grams(held)))
    coded = pa.chunked_array(parts, pa.int64()).dictionary_encode().unify_dictionaries()
    found = coded.chunk(0).dictionary.to_numpy() if coded.num_chunks else np.zeros(0, np.int64)
    order = np.argsort(found)
    place = np.empty(len(found), np.int32)
    place[order] = np.arange(len(found), dtype=np.int32)
    at = [place[part.indices.to_numpy()] for part in coded.chunks]
    return found[order], np.concatenate(at) if at else np.zeros(0, np.int32)


def _shards(grams: np.ndarray, number: int) -> np.ndarray:
    """Shard of each n-gram, by the three symbols before its last: with them, all counts that its probability takes meet."""
    core = (grams >> BITS & (1 << TABLE_ORDER * BITS) - 1).astype(np.uint64)
    return ((core * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(number)).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: all lowest bytes first, so that the many zero bytes of small ones compress."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8")[:, 0]


def _repeats(counts: np.ndarray) -> np.ndarray:
    """How many n-grams were counted once, twice, three and four times."""
    return np.bincount(counts[counts < 5].astype(np.int64), minlength=5)[1:5]


def _discounts(repeats: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2, and 3 or more lose, from how many n-grams have the counts 1 to 4."""
    n = [int(x) for x in repeats]
    rate = n[0] / max(n[0] + 2 * n[1], 1)
    return np.array([0.0] + [min(max(k - (k + 1) * rate * n[k] / max(n[k - 1], 1), 0.1), k) for k in (1, 2, 3)])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probability of the last symbol of every n-gram given those before it, from a table of all counts.

    Interpolated modified Kneser-Ney smoothing: counts of one, two, and three or more lose a
    discount of their own; the mass goes to the next shorter n-gram, which counts the different
    symbols seen before it instead of its occurrences.
    """
    levels = [counts.reshape(-1, SYMBOLS)]
    while levels[-1].size > SYMBOLS:
        levels.append((levels[-1].reshape(SYMBOLS, -1) > 0).sum(0).reshape(-1, SYMBOLS))
    lower = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for level in reversed(levels):
        taken = _discounts(_repeats(level.ravel()))[np.minimum(level, 3).astype(int)]
        total = level.sum(1, keepdims=True)
        spare = np.where(total > 0, taken.sum(1, keepdims=True) / np.maximum(total, 1), 1)
        lower = (level - taken) / np.maximum(total, 1) + spare * np.tile(lower, (len(level) // len(lower), 1))
    return lower.reshape(-1)


def _levels(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the given n-grams and, for each shorter length down to the table's, of the symbols seen before."""
    levels = [(grams, counts)]
    for size in range(ORDER - 1, TABLE_ORDER - 1, -1):
        levels.append(np.unique(levels[-1][0] & (1 << size * BITS) - 1, return_counts=True))
    return levels


def _interpolated(asked: np.ndarray, grams: np.ndarray, counts: np.ndarray, discounts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of the n-grams `asked` from the counts of one length and the probability of the shorter ones."""
    if not len(grams):
        return lower
    taken = discounts[np.minimum(counts, 3)]
    contexts, first = np.unique(grams >> BITS, return_index=True)
    total, spare = np.add.reduceat(counts, first), np.add.reduceat(taken, first)
    at = np.minimum(np.searchsorted(grams, asked), len(grams) - 1)
    of = np.minimum(np.searchsorted(contexts, asked >> BITS), len(contexts) - 1)
    own = np.where(grams[at] == asked, (counts - taken)[at], 0)
    return np.where(contexts[of] == asked >> BITS, (own + spare[of] * lower) / total[of], lower)


def _merged(table: pa.Table, folds: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """A shard's distinct n-grams, their trusted counts for the model of each fold, and the places of those that each block asked."""
    parts = [_unpacked(data).reshape(2, -1) for data in table["data"].to_pylist()]
    grams, place = np.unique(np.concatenate([np.cumsum(p[0]) for p in parts]), return_inverse=True)
    places = np.split(place, np.cumsum([p.shape[1] for p in parts])[:-1])
    counts = [np.zeros(len(grams), np.int64) for _ in range(folds)]
    for block, at, (_, n) in zip(table["block"].to_pylist(), places, parts):
        for fold in range(folds):
            if folds == 1 or block % folds != fold:
                counts[fold][at] += n  # a block asks about an n-gram once
    return grams, counts, places


def perplexities(docs: DataFrame, trusted: DataFrame, block_bytes: int = blocks.BLOCK_BYTES, folds: int = 1) -> DataFrame:
    """(doc_id, lang, perplexity) of every row under a model of the documents whose doc_id is in `trusted`.

    Null and empty texts have no perplexity.  Each block of documents sends its distinct n-grams
    with their counts in trusted texts to the shards that hold them.  The shards join the counts of
    all blocks and answer with probabilities, so the model grows with the corpus and no task or
    broadcast holds it whole.  Only the lengths up to TABLE_ORDER, of which there are few n-grams,
    go to every shard as a table.

    With several folds, blocks are dealt over them, and the model that scores a block leaves out the
    trusted documents of its own fold.  So no document is scored by a model that has seen it, and
    trusted documents score like others of their kind.
    """
    number, _ = blocks.layout(docs, block_bytes)
    named = docs.select(
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.octet_length("text"))), F.lit(number)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
    )
    trusted = trusted.select(F.col("doc_id").cast("long").alias("doc_id"))
    trusted = trusted.select(F.pmod(F.xxhash64("doc_id"), F.lit(number)).cast("int").alias("block"), "doc_id")

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts travel as compressed symbols."""
        press = zstandard.ZstdCompressor(3)
        for batch in batches:
            data = [press.compress((t.as_py() or "").encode().translate(_TO_SYMBOL)) for t in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(data, pa.binary())], ["block", "doc_id", "lang", "symbols"])

    documents = named.mapInArrow(shrink, "block int, doc_id long, lang string, symbols binary")

    def texts(table: pa.Table) -> list[bytes]:
        return [zstandard.decompress(s.as_py()) for s in table["symbols"]]

    def by_shard(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of n-grams by shard, and where each shard's part begins."""
        shards = _shards(grams, number)
        return np.argsort(shards, kind="stable"), np.append(0, np.cumsum(np.bincount(shards, minlength=number)))

    def count(table: pa.Table, known: pa.Table) -> pa.Table:
        if not len(table):
            return blocks.messages([])
        held = texts(table)
        grams, at = _distinct(held)
        good = np.isin(table["doc_id"].fill_null(blocks.NO_ID).to_numpy(), known["doc_id"].drop_null().to_numpy())
        counts = np.bincount(at[np.repeat(good, [len(t) for t in held])], minlength=len(grams))
        order, edges = by_shard(grams)
        grams, counts, block = grams[order], counts[order], table["block"][0].as_py()
        return blocks.messages(
            (block, int(s), GRAMS, _packed(np.append(np.diff(grams[edges[s] : edges[s + 1]], prepend=0), counts[edges[s] : edges[s + 1]])))
            for s in np.flatnonzero(np.diff(edges))
        )

    def summarise(table: pa.Table) -> pa.Table:
        """For each fold, how often each count occurs, by length, and the shard's part of the table of short n-grams."""
        grams, models, _ = _merged(table, folds)
        rows = []
        for fold, counts in enumerate(models):
            *longer, (short, before) = _levels(grams[counts > 0], counts[counts > 0])
            data = np.concatenate([*(_repeats(n) for _, n in longer), short, before])
            rows.append((fold, fold, SUMMARY, data.astype(np.int64).tobytes()))
        return blocks.messages(rows)

    def complete(table: pa.Table) -> pa.Table:
        repeats, counts = np.zeros((ORDER - TABLE_ORDER, 4), np.int64), np.zeros(SYMBOLS**TABLE_ORDER, np.int64)
        for data in table["data"].to_pylist():
            numbers = np.frombuffer(data, np.int64)
            repeats += numbers[: repeats.size].reshape(repeats.shape)
            short, before = numbers[repeats.size :].reshape(2, -1)
            counts[short] += before  # each n-gram stands once in a shard
        fold = table["shard"][0].as_py()
        return blocks.messages([(fold, fold, SUMMARY, repeats.tobytes() + kneser_ney(counts).astype(np.float32).tobytes())])

    def score(table: pa.Table, summary: pa.Table) -> pa.Table:
        if not len(table):
            return blocks.messages([])
        table = blocks.opened(table)
        grams, models, places = _merged(table, folds)
        tables, cut = dict(zip(summary["block"].to_pylist(), summary["data"])), (ORDER - TABLE_ORDER) * 32
        senders, rows = list(zip(table["block"].to_pylist(), table["shard"].to_pylist(), places)), []
        for fold, counts in enumerate(models):
            asking = [sender for sender in senders if sender[0] % folds == fold]
            if not asking:
                continue
            data = tables[fold].as_py()
            repeats = np.frombuffer(data[:cut], np.int64).reshape(-1, 4)
            chance = np.frombuffer(data[cut:], np.float32)[grams & SYMBOLS**TABLE_ORDER - 1].astype(np.float64)
            levels = _levels(grams[counts > 0], counts[counts > 0])[:-1]
            for size, (known, n), seen in zip(range(TABLE_ORDER + 1, ORDER + 1), reversed(levels), reversed(repeats)):
                chance = _interpolated(grams & (1 << size * BITS) - 1, known, n, _discounts(seen), chance)
            answers = np.log(chance).astype(np.float16)
            rows += [(b, s, SCORES, answers[at].tobytes()) for b, s, at in asking]
        return blocks.messages(rows)

    def average(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = np.full(len(table), np.nan)
        if len(table):
            held = texts(table)
            grams, at = _distinct(held)
            order, edges = by_shard(grams)
            chance = np.zeros(len(grams), np.float32)
            for shard, data in blocks.received(answers, SCORES).items():
                chance[order[edges[shard] : edges[shard + 1]]] = np.frombuffer(data, np.float16)
            sizes = np.array([len(t) for t in held])
            full = np.flatnonzero(sizes)
            if len(full):
                begins = (np.cumsum(sizes) - sizes)[full]
                found[full] = np.exp(-np.add.reduceat(chance[at], begins, dtype=np.float64) / sizes[full])
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "lang": table["lang"].cast(pa.string()), "perplexity": pa.array(found, mask=np.isnan(found)),
        })

    asked = blocks.ask(documents, trusted, count, number)
    summary = blocks.answer(blocks.answer(asked, summarise, folds), complete, folds)
    everywhere = summary.select(F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias("shard"), "block", "data")
    scores = blocks.sent(asked.groupBy("shard").cogroup(everywhere.groupBy("shard")), score, "block", number)
    return blocks.conclude(documents, scores, average, "doc_id long, lang string, perplexity double")


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Perplexity and verdict of every document: doc_id, perplexity, kept; one row per input row.

    Trusted documents are those that `labels` (doc_id, quality, toxic) calls good and not toxic.
    Every document is scored by a model of the trusted ones outside its own fold.  A document is kept if its perplexity is at most the given quantile of the
    trusted documents of its language; where a language (or null) has none, that of all trusted
    documents counts.  Null and empty texts have no perplexity and are not kept.  Without trusted
    documents every text is kept.
    """
    checkpoint_dir(docs.sparkSession)
    trusted = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    scored = perplexities(docs, trusted, folds=FOLDS).checkpoint()
    known = scored.join(trusted, "doc_id", "left_semi").where("perplexity IS NOT NULL")
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("limit")
    overall = known.agg(limit).first()["limit"]
    # Written, so that the planner knows how small the table is and leaves the scores where they are.
    known.where("lang IS NOT NULL").groupBy("lang").agg(limit).write.parquet(at := work_path(docs.sparkSession, "perplexity-limits"))
    limits = docs.sparkSession.read.parquet(at)
    allowed = F.coalesce("limit", F.lit(float("inf") if overall is None else overall))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "perplexity", F.coalesce(F.col("perplexity") <= allowed, F.lit(False)).alias("kept")
    )
