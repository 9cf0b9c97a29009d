"""Phrases whose words occur together more than apart, from exact counts over the whole corpus.

A word has a number, and a phrase of up to four words is two longs, `head` and `tail`, with two word
numbers each (0: no word).  Sorted phrases spell the paths of an acyclic automaton: phrases with
equal beginnings share its states, and the weight of a state is the number of times its words occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.llm import blocks

LEAST_COUNT = 30
TOP = 2000
#: Millionths of a score of 1, which a phrase gets if its parts occur nowhere else.
SCALE = 2_000_000
#: Percentage of a phrase's occurrences inside a longer one from which on the longer one stands for it.
COVERED = 80

#: A-Z in lower case, tabs as spaces, and commas for all characters that end a piece of text.
_CHARACTERS = bytes(c | 32 if 65 <= c <= 90 else 32 if c == 9 else 44 if c in b".,;:!?\n\v\f\r" else c for c in range(256))
_PIECE_END = b","
_LOW = 0xFFFFFFFF
#: Copies of each single word among the parts, as most phrases begin or end with a few common ones.
_SALTS = 16


def _tokens(texts: list[str]) -> list[bytes]:
    """Words of all texts in order, with a comma wherever a piece of text ends."""
    return b",".join(t.encode() for t in texts).translate(_CHARACTERS).replace(b",", b" , ").split(b" ")


def _by_language(table: pa.Table) -> Iterator[tuple[str, list[bytes]]]:
    texts: dict[str, list[str]] = {}
    for lang, text in zip(table["lang"].to_pylist(), table["text"].to_pylist()):
        texts.setdefault(lang, []).append(text)
    for lang, mine in texts.items():
        yield lang, [t for t in _tokens(mine) if t]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) of each stretch of documents; the count of the empty word is that of all words."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        rows = []
        for lang, tokens in _by_language(pa.Table.from_batches(held)):
            counts = Counter(tokens)
            counts.pop(_PIECE_END, None)
            rows += [(lang, b"", counts.total()), *((lang, word, n) for word, n in counts.items())]
        lang, word, n = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(lang, pa.string()), pa.array(word, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["lang", "word", "n"])

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > blocks.BLOCK_BYTES:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _numbered(words: DataFrame) -> DataFrame:
    """Add a number from 1 to 2**31 to each row of a checkpointed table."""
    placed = words.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    parts = (placed.agg(F.max(F.shiftright("place", 33))).first()[0] or 0) + 1
    number = F.col("place").bitwiseAND((1 << 33) - 1) * parts + F.shiftright("place", 33) + 1
    return placed.withColumn("number", F.when(number < 1 << 31, number).otherwise(F.raise_error(F.lit("too many words")))).drop("place")


def _distinct_words(table: pa.Table, _: None) -> pa.Table:
    rows = [(lang, word) for lang, tokens in _by_language(table) for word in set(tokens) - {_PIECE_END}]
    lang, word = zip(*rows) if rows else ((), ())
    block = pa.array(np.full(len(rows), table["block"][0].as_py() if len(table) else 0, np.int32))
    return pa.table({"block": block, "lang": pa.array(lang, pa.string()), "word": pa.array(word, pa.binary()).cast(pa.string())})


def _summed(head: np.ndarray, tail: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Add up the weights of equal neighbours: (first rows, head, tail, sum)."""
    new = np.ones(len(head), bool)
    new[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])
    first = np.flatnonzero(new)
    return first, head[first], tail[first], np.add.reduceat(n, first) if len(first) else n


def _paths(table: pa.Table, answers: pa.Table) -> pa.Table:
    """The automaton of a block: its distinct phrases of common words, sorted, with their counts.

    At each place stands the longest phrase of up to four words that starts there.
    """
    known: dict[str, dict[bytes, int]] = {}
    words = answers["word"].cast(pa.binary()).to_pylist()
    for lang, word, number in zip(answers["lang"].to_pylist(), words, answers["number"].to_pylist()):
        known.setdefault(lang, {})[word] = number
    flat = [np.zeros(0, np.int64)]
    for lang, tokens in _by_language(table):
        get = known.get(lang, {}).get
        flat += [np.fromiter((get(t, 0) for t in tokens), np.int64, len(tokens)), np.zeros(4, np.int64)]
    one = np.concatenate(flat)
    two, three, four = one[1:-2], one[2:-1], one[3:]
    starts = np.flatnonzero((one[:-3] > 0) & (two > 0))
    one, two, three, four = one[starts], two[starts], three[starts], four[starts]
    head, tail = one << 32 | two, np.where(three > 0, three << 32 | four, 0)
    order = np.lexsort((tail, head))
    _, head, tail, n = _summed(head[order], tail[order], np.ones(len(order), np.int64))
    return pa.table({"head": head, "tail": tail, "n": n})


def _common_states(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Unite the sorted paths of a range of phrases and add up the weights of every state.

    A state that another batch may share, as it touches an end of this one, is passed on however
    small its weight here; of all others, only the common ones are.
    """
    for batch in batches:
        head, tail, n = (c.to_numpy() for c in batch.columns)
        found = []
        for keep_tail, deep in ((0, tail >= 0), (~_LOW, tail > 0), (~0, (tail & _LOW) > 0)):
            at = np.flatnonzero(deep)
            if len(at):
                first, h, t, total = _summed(head[at], tail[at] & keep_tail, n[at])
                kept = total >= least
                kept[[0, -1]] = True
                found.append((h[kept], t[kept], total[kept]))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["head", "tail", "n"])


def _phrase_counts(docs: DataFrame, words: DataFrame, least: int, block_bytes: int) -> DataFrame:
    """(head, tail, n) of every phrase of two to four words that occurs `least` times in its language."""
    number, _ = blocks.layout(docs, block_bytes)
    documents = docs.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(number)).cast("int"))
    asked = blocks.conclude(documents, None, _distinct_words, "block int, lang string, word string")
    answers = asked.join(words.select("lang", "word", "number"), ["lang", "word"])
    paths = blocks.conclude(documents, answers, _paths, "head long, tail long, n long")
    # ranges of whole phrases: however common a word or a pair, its phrases spread over many tasks
    ranges = paths.repartitionByRange("head", "tail").sortWithinPartitions("head", "tail")
    states = ranges.mapInArrow(lambda batches: _common_states(batches, least), paths.schema)
    return states.groupBy("head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _parts() -> dict[str, Column]:
    """Every stretch of a phrase's words, by its first and last word, as a phrase of its own."""
    head, tail = F.col("head"), F.col("tail")
    high = lambda c: c.bitwiseAND(~_LOW)
    second, fourth = F.shiftleft(head, 32), F.shiftleft(tail, 32)
    third = F.shiftrightunsigned(tail, 32)
    phrase = lambda a, b=F.lit(0).cast("long"): F.struct(a.alias("head"), b.alias("tail"))
    return {
        "1": phrase(high(head)), "12": phrase(head), "123": phrase(head, high(tail)),
        "234": phrase(second.bitwiseOR(third), fourth), "23": phrase(second.bitwiseOR(third)),
        "34": phrase(tail), "2": phrase(second), "3": phrase(high(tail)), "4": phrase(fourth),
    }


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add lang, l, r and score of the cut that scores lowest.

    The cut phrases are composed with the automaton of all counts: each part reads off its weight.
    """
    part, long = _parts(), F.lit(True)
    three, four = F.col("tail") > 0, F.col("tail").bitwiseAND(_LOW) > 0
    cuts = {  # number of words: (first part, rest) of each cut
        2: [("1", "2")], 3: [("1", "23"), ("12", "3")], 4: [("1", "234"), ("12", "34"), ("123", "4")],
    }
    sides = {size: F.array(*[
        F.struct(F.lit(k).alias("cut"), F.lit(side).alias("side"), part[name].alias("part"))
        for k, cut in enumerate(cut_list, 1) for side, name in enumerate(cut)
    ]) for size, cut_list in cuts.items()}
    asked = phrases.select("head", "tail", "n", F.explode(F.when(four, sides[4]).when(three, sides[3]).otherwise(sides[2])).alias("c"))
    single = F.col("c.part.head").bitwiseAND(_LOW) == 0
    salt = F.when(single, F.pmod(F.xxhash64("head", "tail"), F.lit(_SALTS))).otherwise(0).cast("int")
    asked = asked.select("head", "tail", "n", "c.cut", "c.side", F.col("c.part.head").alias("h"), F.col("c.part.tail").alias("t"), salt.alias("salt"))
    alone = words.select(
        F.shiftleft("number", 32).alias("h"), F.lit(0).cast("long").alias("t"), F.col("n").alias("weight"), "lang",
        F.explode(F.array(*map(F.lit, range(_SALTS)))).alias("salt"),
    )
    weights = alone.unionByName(phrases.select(
        F.col("head").alias("h"), F.col("tail").alias("t"), F.col("n").alias("weight"), F.lit(None).cast("string").alias("lang"), F.lit(0).alias("salt"),
    ))
    of_side = lambda side: F.max(F.when(F.col("side") == side, F.col("weight")))
    pairs = asked.join(weights, ["h", "t", "salt"]).groupBy("head", "tail", "n", "cut").agg(
        of_side(0).alias("l"), of_side(1).alias("r"), F.max("lang").alias("lang"),
    )
    exact = F.expr(f"(CAST({SCALE} AS DECIMAL(38, 0)) * n) DIV CAST(l + r AS DECIMAL(20, 0))").cast("long")
    lowest = F.min(F.struct(exact.alias("score"), "cut", "l", "r"))
    return pairs.groupBy("head", "tail", "n").agg(lowest.alias("s"), F.max("lang").alias("lang")).select("head", "tail", "n", "lang", "s.l", "s.r", "s.score")


def _uncovered(phrases: DataFrame) -> DataFrame:
    """The phrases that no longer phrase stands for."""
    part = _parts()
    inside = F.when(F.col("tail").bitwiseAND(_LOW) > 0, F.array(*[part[k] for k in ("12", "23", "34", "123", "234")])).when(
        F.col("tail") > 0, F.array(part["12"], part["23"]))
    longer = phrases.select("n", F.explode(inside).alias("p")).groupBy("p.head", "p.tail").agg(F.max("n").alias("longer"))
    covered = F.coalesce(F.col("longer"), F.lit(0)) * 100 >= F.col("n") * COVERED
    return phrases.join(longer, ["head", "tail"], "left").where(~covered).select("head", "tail")


def mine(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """The `top` phrases of each language, by how rarely their parts occur without each other.

    Texts are split at `.,;:!?` and line ends into pieces and those at spaces and tabs into words, with
    A-Z in lower case.  A phrase is two to four words of one piece that occur `least` times or more.
    Cut after any of its words, it scores its count over the mean count of both parts, in millionths;
    the lowest-scoring cut counts.  A phrase is left out if at least COVERED percent of it lie inside
    one longer phrase.  Ties go to the more frequent phrase, then to the first by bytes.

    Returns lang (`und` for null), rank from 1, phrase, its count a, the counts l and r of its two
    parts, n words of the language, and score.  Null texts are empty.  All counts are exact.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = docs.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # no phrase is more frequent than its words, so all others can be forgotten
    words = _numbered(counted.where((F.col("n") >= least) | (F.col("word") == "")))
    totals = words.where("word = ''").select(F.col("lang").alias("_lang"), F.col("n").alias("n"))
    words = words.where("word <> ''")
    phrases = _phrase_counts(docs, words, least, block_bytes).checkpoint()
    scored = _scored(phrases, words).join(_uncovered(phrases), ["head", "tail"])
    best = [F.desc("score"), F.desc("a")]
    found = scored.withColumnRenamed("n", "a").withColumn("deal", F.pmod(F.xxhash64("head", "tail"), F.lit(64)))
    for group in (["lang", "deal"], ["lang"]):  # in two steps, so that no task sees all phrases of a language
        found = found.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("place") <= top).drop("place")
    found = found.drop("deal").checkpoint()
    numbers = F.array(*[F.shiftrightunsigned(c, 32) if high else F.col(c).bitwiseAND(_LOW) for c in ("head", "tail") for high in (True, False)])
    spelled = found.select("head", "tail", F.posexplode(numbers).alias("at", "number")).join(words.select("number", "word"), "number")
    spelled = spelled.groupBy("head", "tail").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    phrase = F.array_join(F.col("w.word"), " ").alias("phrase")
    ranked = found.join(spelled.select("head", "tail", phrase), ["head", "tail"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, F.col("lang") == F.col("_lang")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
