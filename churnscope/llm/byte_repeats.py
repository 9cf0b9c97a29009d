"""Removal of byte passages that occur earlier in the corpus, by suffix arrays of shards."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from churnscope.llm import blocks
from churnscope.llm.suffixes import shared_with_previous, suffix_array

LENGTH = 100
#: Bytes of the anchors that bring equal strings to one shard.
ANCHOR = 24
#: Ends a passage; no UTF-8 text holds this byte.
END = 0xFF

#: Passages of one anchor from which on their strings are compared one by one, if their texts differ.
CROWD = 4096
#: Different texts, as told by one byte of each, that make an anchor with so many passages crowded.
CROWD_TEXTS = 32

ANCHORS, PASSAGES, STRINGS = 0, 1, 2
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_CHUNK = 1 << 17
_PLACE_BITS = np.uint64(31)


class Block(NamedTuple):
    """Texts of a block one after the other, and its passages: runs of string starts that share an anchor."""

    data: bytes
    ends: np.ndarray  # of each document
    starts: np.ndarray  # first string start of each passage
    counts: np.ndarray  # string starts in each passage
    anchors: np.ndarray  # hash of each passage's anchor
    marks: np.ndarray  # one byte that depends on all of each passage's text


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    words = np.ndarray(len(text) - 7, np.uint64, text.tobytes(), strides=(1,))
    count = len(text) - ANCHOR + 1
    mixed = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    for offset, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ words[offset : offset + count]) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(29))


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Anchors have the smallest hashes around; this deals them evenly over the whole hash space."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _read(docs: pa.Table, length: int) -> Block:
    """Cut a block's texts into passages.

    The anchor of a string is the leftmost of its 24-byte parts with the smallest hash.  It depends
    on the string alone, so equal strings have equal anchors wherever they stand.  A text's passages
    depend on that text alone: a block's texts may come in another order each time they are read.
    """
    texts = [t.as_py().encode() for t in docs.column("text")]
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    valid = np.ones(len(data), bool)
    for end, text in zip(ends, texts):
        valid[max(end - len(text), end - length + 1) : end] = False
    array, reach = np.frombuffer(data, np.uint8), length - ANCHOR + 1
    starts, counts, anchors, marks, at = [], [], [], [], 0
    while at <= len(data) - length:
        hashes = _anchor_hashes(array[at : at + _CHUNK + length - 1])
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < reach:
            least = np.minimum(least[: len(least) - reach + span], least[reach - span :])
        place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        place[~valid[at : at + len(place)]] = -1
        edges, end = np.flatnonzero(np.diff(place, prepend=-2)), len(place)
        if place[-1] >= 0 and at + end <= len(data) - length:
            edges, end = edges[:-1], edges[-1]  # the last passage may go on: the next chunk reads it whole
        used = place[edges] >= 0
        starts.append(edges[used] + at)
        counts.append(np.diff(edges, append=end)[used])
        anchors.append(_spread(hashes[place[edges[used]]]))
        total = np.append(np.uint64(0), np.cumsum(hashes))
        marks.append((_spread(total[edges[used] + counts[-1] + reach - 1] - total[edges[used]]) >> np.uint64(56)).astype(np.uint8))
        at += int(end)
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Block(data, ends, joined(starts, np.int64), joined(counts, np.int64), joined(anchors, np.uint64), joined(marks, np.uint8))


def _string_hashes(data: bytes, places: np.ndarray, length: int) -> np.ndarray:
    """Two independent 64-bit hashes of the strings of `length` bytes at ascending places, a column each.

    Hashes of strings twice as long come from those of their halves, for all places of a chunk at once.
    """
    array, found = np.frombuffer(data, np.uint8), [np.zeros((2, 0), np.uint64)]
    for at in range(0, len(data), _CHUNK):
        here = places[slice(*np.searchsorted(places, (at, at + _CHUNK)))] - at
        if not len(here):
            continue
        halves = []
        for factor in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)):
            part, size, whole, done = (array[at : at + _CHUNK + length - 1] + np.uint64(1)) * factor, 1, None, 0
            join = lambda left, right: (left ^ (left >> np.uint64(32))) * factor + right
            while True:
                if length & size:
                    whole = part if whole is None else join(whole[: len(part) - done], part[done:])
                    done += size
                if done == length:
                    break
                part, size = join(part[:-size], part[size:]), 2 * size
            halves.append(_spread(whole[here]))
        found.append(np.array(halves))
    return np.concatenate(found, axis=1)


def _earliest(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String of the smallest key of each set of equal ones, in order of their hashes, the set of each string, and whether it comes later."""
    order = np.lexsort((keys, hashes[0]))
    new = np.ones(len(order), bool)
    new[1:] = hashes[0, order[1:]] != hashes[0, order[:-1]]
    if (hashes[1, order[1:]] != hashes[1, order[:-1]])[~new[1:]].any():  # different strings that share the first half
        order = np.lexsort((keys, hashes[1], hashes[0]))
        new[1:] = (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(0)
    first, group = order[new], np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return first, group, keys > keys[first][group]


def _first_copies(contents: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Earliest passage of each content, the content of each passage, and whether an earlier copy exists."""
    order = np.lexsort((keys, contents))
    new = np.diff(contents[order], prepend=~contents[order[:1]]) != 0 if len(order) else np.zeros(0, bool)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    first = order[new]
    return first, group, keys > keys[first][group] if len(order) else np.zeros(0, bool)


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of runs of `counts` entries from `starts`, one run after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def remove_repeats(docs: DataFrame, length: int = LENGTH, block_bytes: int = blocks.BLOCK_BYTES, crowd: int = CROWD) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that also starts earlier in the corpus.

    Earlier means in a document of smaller doc_id, or at a smaller place in a document of the same
    doc_id.  Strings are judged on the input and never cross documents.  Returns one row per input
    row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256.  Null texts
    are empty; rows without doc_id come after all others.

    Strings travel in passages that share an anchor, so equal ones meet in one shard.  Passages whose
    anchor occurs once in the corpus hold no repeated string and stay at home, and a block sends a
    passage once however many copies it has.  Each shard orders its passages' suffixes by induced
    sorting; neighbours with a common prefix of `length` bytes are copies, and all but the earliest
    are reported back.

    A line that very many documents hold between different texts gives its anchors ever more
    passages.  From `crowd` passages on, the strings of such an anchor are dealt over all shards by
    their own 128-bit hashes instead.  A block sends each of them once.
    """
    number, _ = blocks.layout(docs, block_bytes)
    documents = blocks.in_blocks(docs, number)

    def shard_edges(hashes: np.ndarray) -> np.ndarray:
        return np.append(np.searchsorted(hashes, np.array([(s << 64) // number for s in range(number)], np.uint64)), len(hashes))

    def ask_anchors(table: pa.Table, _: None) -> pa.Table:
        read = _read(table, length)
        found, first, counts = np.unique(read.anchors, return_index=True, return_counts=True)
        columns = found, np.minimum(counts, 255).astype(np.uint8), read.marks[first]
        edges, block = shard_edges(found), table["block"][0].as_py()
        return blocks.messages(
            (block, int(s), ANCHORS, b"".join(column[edges[s] : edges[s + 1]].tobytes() for column in columns))
            for s in np.flatnonzero(np.diff(edges))
        )

    def count_anchors(table: pa.Table) -> pa.Table:
        """For each anchor two bits: whether it is repeated, and whether it is crowded."""
        sizes = [len(d) // 10 for d in table["data"].to_pylist()]
        anchors = np.concatenate([np.frombuffer(d, np.uint64, n) for d, n in zip(table["data"].to_pylist(), sizes)])
        counts, marks = np.concatenate([np.frombuffer(d, np.uint8, offset=8 * n).reshape(2, n) for d, n in zip(table["data"].to_pylist(), sizes)], axis=1)
        _, group = np.unique(anchors, return_inverse=True)
        total = np.bincount(group, weights=counts)
        texts = np.bincount(np.unique(group * 256 + marks) // 256)
        flags = np.array([total > 1, (total >= crowd) & (texts >= min(crowd, CROWD_TEXTS))])[:, group]
        answers = np.split(flags, np.cumsum(sizes)[:-1], axis=1)
        return blocks.messages(
            (block, shard, ANCHORS, np.packbits(bits).tobytes())
            for block, shard, bits in zip(table["block"].to_pylist(), table["shard"].to_pylist(), answers)
        )

    def judged(table: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray]:
        """The block, and which of its passages have a repeated anchor that is not crowded, and which a crowded one."""
        block = _read(table, length)
        found, group = np.unique(block.anchors, return_inverse=True)
        edges, flags = shard_edges(found), np.zeros((2, len(found)), bool)
        for shard, data in blocks.received(answers, ANCHORS).items():
            size = edges[shard + 1] - edges[shard]
            flags[:, edges[shard] : edges[shard + 1]] = np.unpackbits(np.frombuffer(data, np.uint8), count=2 * size).reshape(2, size)
        often, crowded = flags[:, group]
        return block, np.flatnonzero(often & ~crowded), np.flatnonzero(crowded)

    def single_strings(table: pa.Table, block: Block, crowded: np.ndarray) -> tuple:
        """Strings of crowded anchors: their places, the earliest of each in the block, and what identifies those."""
        places = _runs(block.starts[crowded], block.counts[crowded])
        row = np.searchsorted(block.ends, places, side="right")
        ids, inside = table["doc_id"].fill_null(blocks.NO_ID).to_numpy(), places - np.append(0, block.ends)[row]
        hashes = _string_hashes(block.data, places, length)
        first, group, later = _earliest(hashes, (np.unique(ids, return_inverse=True)[1].astype(np.int64)[row] << 32) | inside)
        return places, group, later, shard_edges(hashes[0, first]), np.array([*hashes[:, first].view(np.int64), ids[row[first]], inside[first]])

    def suspects(table: pa.Table, block: Block, chosen: np.ndarray) -> tuple:
        """Chosen passages, in order of their anchors, and their first copies in the block."""
        starts, counts, anchors = block.starts[chosen], block.counts[chosen], block.anchors[chosen]
        row = np.searchsorted(block.ends, starts, side="right")
        ids = table["doc_id"].fill_null(blocks.NO_ID).to_numpy()
        inside = starts - np.append(0, block.ends)[row]
        contents = np.fromiter((xxhash.xxh64_intdigest(block.data[a : a + n + length - 1]) for a, n in zip(starts.tolist(), counts.tolist())), np.uint64, len(starts))
        keys = (np.unique(ids, return_inverse=True)[1][row].astype(np.int64) << 32) | inside
        first, group, later = _first_copies(contents, keys)
        by_anchor = np.argsort(anchors[first], kind="stable")
        place = np.empty(len(first), np.int64)
        place[by_anchor] = np.arange(len(first))
        first = first[by_anchor]
        return starts, counts, place[group], later, first, shard_edges(anchors[first]), contents, ids[row], inside

    def send_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return blocks.messages([])
        block, chosen, crowded = judged(table, answers)
        starts, counts, _, _, first, edges, contents, ids, inside = suspects(table, block, chosen)
        *_, cuts, strings = single_strings(table, block, crowded)

        def packed(chosen: np.ndarray) -> bytes:
            text = b"".join(block.data[a : a + n + length - 1] + b"\xff" for a, n in zip(starts[chosen].tolist(), counts[chosen].tolist()))
            return b"".join((np.int64(len(chosen)).tobytes(), contents[chosen].tobytes(), ids[chosen].tobytes(), inside[chosen].tobytes(), counts[chosen].tobytes(), text))

        name = table["block"][0].as_py()
        rows = [(name, int(s), PASSAGES, packed(first[edges[s] : edges[s + 1]])) for s in np.flatnonzero(np.diff(edges))]
        rows += [(name, int(s), STRINGS, strings[:, cuts[s] : cuts[s + 1]].tobytes()) for s in np.flatnonzero(np.diff(cuts))]
        return blocks.messages(rows)

    def compare_strings(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(d, np.int64).reshape(4, -1) for d in table["data"].to_pylist()]
        strings = np.concatenate(parts, axis=1)
        keys = (np.unique(strings[2], return_inverse=True)[1].astype(np.int64) << 32) | strings[3]
        later = np.split(_earliest(strings[:2], keys)[2], np.cumsum([p.shape[1] for p in parts])[:-1])
        return blocks.messages(
            (block, shard, STRINGS, np.packbits(bits).tobytes())
            for block, shard, bits in zip(table["block"].to_pylist(), table["shard"].to_pylist(), later)
        )

    def sort_passages(table: pa.Table) -> pa.Table:
        heads, texts = [], []
        for data in table["data"].to_pylist():
            size = int.from_bytes(data[:8], "little")
            heads.append(np.frombuffer(data, np.int64, 4 * size, 8).reshape(4, size))
            texts.append(np.frombuffer(data, np.uint8, offset=8 + 32 * size))
        contents, ids, inside, counts = np.concatenate(heads, axis=1)
        keys = (np.unique(ids, return_inverse=True)[1].astype(np.int64) << 32) | inside
        first, group, later = _first_copies(contents.view(np.uint64), keys)
        sizes = counts + length
        begins = np.cumsum(sizes) - sizes
        text = np.concatenate(texts)[_runs(begins[first], sizes[first])]
        begins = np.cumsum(sizes[first]) - sizes[first]
        strings = _runs(begins, counts[first])
        key = np.zeros(len(text), np.int64)
        key[strings] = _runs(keys[first], counts[first])
        is_string = np.zeros(len(text), bool)
        is_string[strings] = True
        order = suffix_array(text, length)
        order = order[is_string[order]]
        new = np.flatnonzero(~shared_with_previous(text, order, length))
        earliest = np.repeat(np.minimum.reduceat(key[order], new), np.diff(new, append=len(order)))
        repeated = np.zeros(len(text), bool)
        repeated[order] = key[order] > earliest
        bits = repeated[_runs(begins[group], counts)] | np.repeat(later, counts)
        answers = np.split(bits, np.cumsum([h[3].sum() for h in heads])[:-1])
        return blocks.messages(
            (block, shard, PASSAGES, np.packbits(part).tobytes())
            for block, shard, part in zip(table["block"].to_pylist(), table["shard"].to_pylist(), answers)
        )

    def find_earlier(table: pa.Table) -> pa.Table:
        steps, works = table["step"].to_numpy(), {PASSAGES: sort_passages, STRINGS: compare_strings}
        return pa.concat_tables(work(table.filter(pa.array(steps == step))) for step, work in works.items() if step in steps)

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        removed, spans, digests, sizes = [], [], [], []
        if len(table):
            block, chosen, crowded = judged(table, answers)
            starts, counts, place, later, first, edges, *_ = suspects(table, block, chosen)
            begins = np.cumsum(counts[first]) - counts[first]
            bits = np.zeros(counts[first].sum(), bool)
            for shard, data in blocks.received(answers, PASSAGES).items():
                chosen = counts[first[edges[shard] : edges[shard + 1]]]
                at = begins[edges[shard]]
                bits[at : at + chosen.sum()] = np.unpackbits(np.frombuffer(data, np.uint8), count=chosen.sum())
            gone = np.repeat(later, counts)
            if len(first):
                gone |= bits[_runs(begins[place], counts)]
            places, group, later, cuts, strings = single_strings(table, block, crowded)
            elsewhere = np.zeros(strings.shape[1], bool)
            for shard, data in blocks.received(answers, STRINGS).items():
                elsewhere[cuts[shard] : cuts[shard + 1]] = np.unpackbits(np.frombuffer(data, np.uint8), count=cuts[shard + 1] - cuts[shard])
            covers = np.append(_runs(starts, counts)[gone], places[later | elsewhere[group]])
            marks = np.zeros(len(block.data) + 1, np.int32)
            marks[covers] += 1
            marks[covers + length] -= 1
            gone = np.cumsum(marks[:-1]) > 0
            data = np.frombuffer(block.data, np.uint8)
            for begin, end in zip(np.append(0, block.ends[:-1]), block.ends):
                mine = gone[begin:end]
                sizes.append(end - begin)
                removed.append(int(np.count_nonzero(mine)))
                spans.append(int(np.count_nonzero(mine[1:] & ~mine[:-1]) + mine[:1].sum()))
                digests.append(hashlib.sha256(data[begin:end][~mine] if removed[-1] else data[begin:end]).hexdigest())
        return pa.table({
            "doc_id": table["doc_id"] if len(table) else pa.array([], pa.int64()), "n_bytes": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
        })

    often = blocks.answer(blocks.ask(documents, None, ask_anchors, number), count_anchors, number)
    earlier = blocks.answer(blocks.ask(documents, often, send_passages, number), find_earlier, number)
    return blocks.conclude(documents, often.union(earlier), keep, RESULT)
