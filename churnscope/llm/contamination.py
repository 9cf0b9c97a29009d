"""Benchmark passages inside documents, found for all test items at once by a Wu-Manber search."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WINDOW = 10
#: Benchmark text searched for in one pass.  A Python worker holds some 60 times as much in tables.
BENCHMARK_BYTES = 4 << 20
#: Bytes of normalised text that one cursor walks through.
STRETCH = 2048

#: Capitals A-Z become small; every other ASCII character that is no letter or digit separates words.
_WORD_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Patterns(NamedTuple):
    """Search tables for strings of similar length; the search looks at their first `least` bytes."""

    least: int
    drop: np.uint64  # bits of an 8-byte value that lie before the block
    bits: np.uint64  # bits of a hash that are no part of a table index
    shift: np.ndarray  # by hash of a block: bytes that the window may move on
    buckets: dict[tuple[int, bytes], list[bytes]]  # by last block and first bytes


def _values(buffer: bytes) -> np.ndarray:
    """The 8-byte value that starts at each byte."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))


def _patterns(strings: list[bytes]) -> Patterns:
    least = min(map(len, strings))
    width = min(8, (least + 1) // 2)
    drop = np.uint64(64 - 8 * width)
    bits = np.uint64(64 - min(26, max(16, (len(strings) * 8 * 8).bit_length())))
    heads = b"".join(bytes(8) + s[:least] for s in strings)
    values, starts = _values(heads), np.arange(len(strings)) * (least + 8)
    shift = np.full(1 << (64 - int(bits)), min(least - width + 1, 255), np.uint8)
    for end in range(width, least + 1):  # later blocks allow less
        shift[(values[starts + end] >> drop) * _SPREAD >> bits] = min(least - end, 255)
    buckets = defaultdict(list)
    for string, block in zip(strings, (values[starts + least] >> drop).tolist()):
        buckets[block, string[: min(8, least)]].append(string)
    return Patterns(least, drop, bits, shift, dict(buckets))


class Search:
    """All windows of a set of benchmark items, ready to be found in documents."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.windows: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for k in range(max(len(words) - window, 0) + 1 if words else 0):
                self.windows[b" %b " % b" ".join(words[k : k + window])].update([item] if item is not None else [])
        by_length = defaultdict(list)
        for string in self.windows:
            by_length[len(string).bit_length()].append(string)
        self.tables = [_patterns(strings) for strings in by_length.values()]

    def occurrences(self, buffer: bytes) -> Iterator[tuple[int, bytes]]:
        """Place and string of every window in a buffer that starts with eight spare bytes."""
        values = _values(buffer)
        for table in self.tables:
            # `at` is the end of the part of the text that stands against the first `least` bytes
            at = np.arange(8, len(buffer) + 1, STRETCH)
            stop = np.append(at[1:], len(buffer) + 1)
            at[0] = 8 + table.least
            while len(at := at[keep := at < stop]):
                stop = stop[keep]
                blocks = values[at - 8] >> table.drop
                step = table.shift[blocks * _SPREAD >> table.bits]
                zero = np.flatnonzero(step == 0)
                for end, block in zip(at[zero].tolist(), blocks[zero].tolist()):
                    start = end - table.least
                    for string in table.buckets.get((block, buffer[start : start + min(8, table.least)]), ()):
                        if buffer.startswith(string, start):
                            yield start, string
                at = at + np.maximum(step, 1)


@lru_cache(maxsize=2)
def _loaded(items: bytes, window: int) -> Search:
    return Search(json.loads(items), window)


def _search_batch(search: Search, texts: list[str | None]) -> tuple[list[int], dict[int, np.ndarray], dict[int, set[str]]]:
    """Word count of each text; for texts with occurrences, the numbers of the hit words and the items."""
    words = [words_of(t) for t in texts]
    counts = [len(w) for w in words]
    buffer = bytes(8) + b"".join(b" %b " % b" ".join(w) for w in words)
    found = list(search.occurrences(buffer))
    if not found:
        return counts, {}, {}
    raw = np.frombuffer(buffer, np.uint8)
    word_starts = np.flatnonzero((raw[:-1] == 32) & (raw[1:] != 32))
    ends = np.cumsum(counts)
    first = np.searchsorted(word_starts, [start for start, _ in found])
    length = np.array([string.count(b" ") - 1 for _, string in found])
    marks = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, first + length, -1)
    hit = np.flatnonzero(np.cumsum(marks) > 0)
    hits, items = {}, defaultdict(set)
    for row, (_, string) in zip(np.searchsorted(ends, first, "right").tolist(), found):
        items[row] |= search.windows[string]
    for row in items:
        low, high = np.searchsorted(hit, [ends[row] - counts[row], ends[row]])
        hits[row] = hit[low:high] - (ends[row] - counts[row])
    return counts, hits, items


def find_passages(docs: DataFrame, benchmark: DataFrame, *keep: str, window: int = WINDOW, benchmark_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Where documents repeat passages of a benchmark (item_id, text).

    Words are runs of letters and digits, with A-Z in lower case.  A window is `window` consecutive
    words of an item; an item with fewer words, but not none, is one window.  Returns one row per
    input row: doc_id, the columns `keep`, n_words, hits (numbers of the words inside any occurrence
    of a window, from zero) and items (sorted ids of the items whose windows occur).  A null text has
    no words.  An item without an id marks words but is not listed.

    Documents are read where they lie, without a shuffle.  Each task gets the text of the benchmark,
    which is cut into parts of about `benchmark_bytes`: a larger benchmark takes one pass for each.
    """
    spark = docs.sparkSession
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    parts = math.ceil((known.select(F.sum(F.octet_length("text"))).first()[0] or 0) / benchmark_bytes) or 1
    rows = docs.select(
        F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"), F.col("doc_id").cast("long").alias("doc_id"), *keep,
    )
    for part in range(parts):
        if part:  # one search at a time in each task
            rows = rows.checkpoint()
        here = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(json.dumps([tuple(r) for r in here.collect()]).encode())

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = _loaded(shared.value, window)
            for batch in batches:
                counts, hits, items = _search_batch(search, batch.column(0).to_pylist())
                all_hits, all_items = batch.column(2).to_pylist(), batch.column(3).to_pylist()
                for row in hits:
                    all_hits[row] = np.union1d(all_hits[row], hits[row]).astype(np.int32)
                    all_items[row] = sorted(items[row].union(all_items[row]))
                columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(all_hits, pa.list_(pa.int32())), pa.array(all_items, pa.list_(pa.string()))]
                yield pa.record_batch(columns + batch.columns[4:], batch.schema.names)

        rows = rows.mapInArrow(scan, rows.schema)
    return rows.select("doc_id", *keep, "n_words", "hits", "items")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit words inside benchmark windows, n_items and the
    digest items_sha256 of their comma-joined ids, and whether the document is contaminated."""
    found = find_passages(docs, benchmark, window=window)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
