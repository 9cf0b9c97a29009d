"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from churnscope.llm import blocks

WINDOW = 13
#: Counters in each row of the sketch for each byte of text: some five for each window of words.
COUNTERS_PER_BYTE = 1

#: Steps of messages: one for each row of the sketch, then the exact comparison.
SKETCH_ROWS, EXACT = (0, 1), 2
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def _windows(docs: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
    """Both halves of the 128-bit hash of each window of a block, its first word's place, and the words of each document.

    Documents stand one after the other, so that places count through the whole block.
    """
    words = [t.as_py().encode().split() for t in docs.column("text")]
    lengths = np.array([len(w) for w in words])
    digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(w) for doc in words for w in doc), np.uint64).reshape(-1, 2)
    count = max(len(digests) - window + 1, 0)
    halves = []
    for half, factor in enumerate((np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))):
        one, rolled = digests[:, half].copy(), np.zeros(count, np.uint64)
        for k in range(window):
            rolled = rolled * factor + one[k : k + count]
        halves.append(rolled)
    left = np.repeat(np.cumsum(lengths), lengths)[:count] - np.arange(count)  # words up to the document's end
    places = np.flatnonzero(left >= window)
    return _mixed(halves[0][places]), halves[1][places], places, words


def _starts(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Where a new window begins among sorted ones: windows are equal if both halves of their hashes are."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (others[1:] != others[:-1])
    return np.flatnonzero(new)


def _by_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of sorted hashes begins, and the end."""
    edges = [(s << 64) // shards for s in range(shards)]
    return np.append(np.searchsorted(hashes, np.array(edges, np.uint64)), len(hashes))


def _packed(cells: np.ndarray) -> bytes:
    """Sorted counter numbers as differences of two or four bytes."""
    steps = np.diff(cells, prepend=0)
    small = not len(steps) or steps.max() < 1 << 16
    return (b"\2" if small else b"\4") + steps.astype("<u2" if small else "<u4").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "<u2" if data[0] == 2 else "<u4", offset=1), dtype=np.int64)


def remove_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Drop every word covered by a window of words that also starts in a document of smaller doc_id.

    Returns one row per input row: doc_id, n_words, n_removed and kept_sha256, the digest of the
    kept words joined by single spaces.  Windows are judged on the input, not on what is left.
    Texts that are null or shorter than a window lose nothing; rows of one doc_id don't count
    against each other; rows without doc_id come after all others.

    First every block of documents counts its windows in a sparse count-min sketch of two rows.  The
    shards of the hash space merge the sketches and tell each block which counters exceed one.  A
    window whose smaller counter does may occur more than once: a sketch never counts too little.  Only those windows are then grouped exactly, by their
    128-bit hash, to find the smallest doc_id of each.  The sketch grows with the number of windows,
    so at any size about one window in 25 passes it needlessly.
    """
    number, block_size = blocks.layout(docs, block_bytes)
    width = 1024 + COUNTERS_PER_BYTE * block_size  # counters of a shard
    documents = blocks.in_blocks(docs, number)

    def cells(hashes: np.ndarray, others: np.ndarray, shard: int, row: int) -> np.ndarray:
        """Counter of each window of a shard in a row of its sketch: either half of the hash picks one."""
        if row:
            return (others % np.uint64(width)).astype(np.int64)
        start = (shard << 64) // number
        return ((hashes - np.uint64(start)) // np.uint64((1 << 64) // number // width + 1)).astype(np.int64)

    def sketch(table: pa.Table, _: None) -> pa.Table:
        hashes, others, *_ = _windows(table, window)
        order, block = np.argsort(hashes), table["block"][0].as_py()
        hashes, others, rows = hashes[order], others[order], []
        edges = _by_shard(hashes, number)
        for shard in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[shard], edges[shard + 1])
            for row in SKETCH_ROWS:
                found, counts = np.unique(cells(hashes[part], others[part], shard, row), return_counts=True)
                rows.append((block, shard, row, np.int32(len(found)).tobytes() + np.packbits(counts > 1).tobytes() + _packed(found)))
        return blocks.messages(rows)

    def merge(table: pa.Table) -> pa.Table:
        total, parts = np.zeros((len(SKETCH_ROWS), width), np.uint8), []
        for row, data in zip(table["step"].to_pylist(), table["data"].to_pylist()):
            count = int.from_bytes(data[:4], "little")
            end = 4 + (count + 7) // 8
            found, twice = _unpacked(data[end:]), np.unpackbits(np.frombuffer(data[4:end], np.uint8), count=count)
            total[row, found] = np.minimum(total[row, found] + 1 + twice, 2)
            parts.append(found.astype(np.int32))
        return blocks.messages(
            (block, shard, row, np.packbits(total[row, found] > 1).tobytes())
            for block, shard, row, found in zip(*(table[c].to_pylist() for c in ("block", "shard", "step")), parts)
        )

    def suspects(table: pa.Table, answers: pa.Table) -> tuple:
        """The block's distinct windows that may be repeated, and for each the smallest doc_id here."""
        hashes, others, places, words = _windows(table, window)
        ids = np.repeat(table["doc_id"].fill_null(blocks.NO_ID).to_numpy(), [len(w) for w in words])[places]
        order = np.argsort(hashes)
        edges, flags = _by_shard(hashes[order], number), np.ones(len(hashes), bool)
        for row in SKETCH_ROWS:
            for shard, data in blocks.received(answers, row).items():
                part = slice(edges[shard], edges[shard + 1])
                _, cell = np.unique(cells(hashes[order[part]], others[order[part]], shard, row), return_inverse=True)
                flags[part] &= np.unpackbits(np.frombuffer(data, np.uint8))[cell].astype(bool)
        order = order[flags]
        order = order[np.lexsort((ids[order], others[order], hashes[order]))]
        return hashes[order], others[order], ids[order], places[order], _starts(hashes[order], others[order]), words

    def smallest(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return blocks.messages([])
        hashes, others, ids, _, first, _ = suspects(table, answers)
        block, edges = table["block"][0].as_py(), _by_shard(hashes[first], number)
        return blocks.messages(
            (block, int(s), EXACT, b"".join(part[first[edges[s] : edges[s + 1]]].tobytes() for part in (hashes, others, ids)))
            for s in np.flatnonzero(np.diff(edges))
        )

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(d, np.uint64).reshape(3, -1) for d in table["data"].to_pylist()]
        hashes, others, ids = np.concatenate(parts, axis=1)
        ids, order = ids.view(np.int64), np.lexsort((others, hashes))
        first = _starts(hashes[order], others[order])
        group = np.empty(len(order), np.int64)
        group[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
        least = np.minimum.reduceat(ids[order], first)
        later = np.split(least[group] < ids, np.cumsum([p.shape[1] for p in parts])[:-1])
        return blocks.messages(
            (block, shard, EXACT, np.packbits(bits).tobytes())
            for block, shard, bits in zip(table["block"].to_pylist(), table["shard"].to_pylist(), later)
        )

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_sha256": pa.array([], pa.string())})
        hashes, _, ids, places, first, words = suspects(table, answers)
        edges, elsewhere = _by_shard(hashes[first], number), np.zeros(len(first), bool)
        for shard, data in blocks.received(answers, EXACT).items():
            part = slice(edges[shard], edges[shard + 1])
            elsewhere[part] = np.unpackbits(np.frombuffer(data, np.uint8), count=edges[shard + 1] - edges[shard])
        group = np.repeat(np.arange(len(first)), np.diff(first, append=len(hashes)))
        covers = places[elsewhere[group] | (ids > ids[first][group])]
        ends = np.cumsum([len(w) for w in words])
        marks = np.zeros(ends[-1] + window + 1, np.int64)
        marks[covers] += 1
        marks[covers + window] -= 1
        gone = np.cumsum(marks) > 0
        removed, digests = [], []
        for doc, end in zip(words, ends):
            mine = gone[end - len(doc) : end]
            removed.append(int(mine.sum()))
            kept = doc if not removed[-1] else [doc[i] for i in np.flatnonzero(~mine)]
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array([len(w) for w in words], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
        })

    repeated = blocks.answer(blocks.ask(documents, None, sketch, number), merge, number)
    earlier = blocks.answer(blocks.ask(documents, repeated, smallest, number), compare, number)
    return blocks.conclude(documents, repeated.union(earlier), keep, RESULT)
