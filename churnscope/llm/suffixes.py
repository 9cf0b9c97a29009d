"""Suffix arrays by induced sorting, in array steps over whole buckets."""

from __future__ import annotations

import numpy as np


def _ascending(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is not, as the text's end is smallest."""
    turns = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    rises = np.append(text[turns[:-1]] < text[turns[:-1] + 1], False)
    return np.repeat(rises, np.diff(turns, prepend=-1))


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost smaller ones (`lms`).

    Buckets hold the suffixes of one first byte.  A bucket is read in its order, and the suffixes
    that start one place earlier are appended to their own buckets in that order: larger ones from
    the front, going up, then smaller ones from the back, going down.
    """
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    heads, tails, order = starts.copy(), ends.copy(), np.empty(len(text), np.int32)
    used = np.flatnonzero(counts)

    def before(places: np.ndarray, smaller: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = places[places > 0] - 1
        places = places[small[places] == smaller]
        first = text[places]
        sizes = np.bincount(first, minlength=256)
        return places[np.argsort(first, kind="stable")], np.flatnonzero(sizes), sizes

    def front(places: np.ndarray) -> None:
        places, chars, sizes = before(places, False)
        at = 0
        for c in chars:
            order[heads[c] : heads[c] + sizes[c]] = places[at : at + sizes[c]]
            heads[c] += sizes[c]
            at += sizes[c]

    def back(places: np.ndarray) -> None:
        places, chars, sizes = before(places, True)
        at = 0
        for c in chars:
            order[tails[c] - sizes[c] : tails[c]] = places[at : at + sizes[c]][::-1]
            tails[c] -= sizes[c]
            at += sizes[c]

    by_char = lms[np.argsort(text[lms], kind="stable")]
    edges = np.append(0, np.cumsum(np.bincount(text[lms], minlength=256)))
    front(np.array([len(text)]))
    for c in used:
        done = starts[c]
        while done < heads[c]:
            done, new = heads[c], order[done : heads[c]]
            front(new)
        front(by_char[edges[c] : edges[c + 1]])
    for c in used[::-1]:
        done = ends[c]
        while done > tails[c]:
            done, new = tails[c], order[tails[c] : done]
            back(new[::-1])
        back(order[starts[c] : heads[c]][::-1])
    return order


def _names(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of the substring from each leftmost smaller suffix to the next, equal ones alike; `order` sorts them."""
    values = np.random.default_rng(0).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sizes = np.diff(lms, append=len(text))
    offset = np.arange(lms[0], len(text)) - np.repeat(lms, sizes)
    mixed = (offset.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * values[text[lms[0] :]]
    code = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), lms - lms[0])
    code += values[text[np.append(lms[1:], len(text) - 1)]] * np.uint64(7) + sizes.astype(np.uint64)
    number = np.empty(len(text), np.int32)
    number[lms] = np.arange(len(lms))
    index = number[order]
    names = np.empty(len(lms), np.int64)
    names[index] = np.cumsum(np.diff(code[index], prepend=code[index[:1]]) != 0)
    return names


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a text of names by their first `depth` names at least.

    Pairs of neighbouring names become the next round's names, twice as deep; a suffix that already
    has a name of its own stays where it is.
    """
    order, size = np.argsort(names, kind="stable"), len(names)
    names, open_, keys, reach = np.append(names, -1), np.arange(size), names[order], 1
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        names[order[open_]] = open_[new][np.cumsum(new) - 1]  # a name is the first place its suffixes may take
        open_ = open_[~(new & np.append(new[1:], True))]
        if reach >= depth or not len(open_):
            return order
        places = order[open_]
        keys = names[places] * (size + 1) + names[np.minimum(places + reach, size)] + 1
        turn = np.argsort(keys, kind="stable")
        order[open_], keys, reach = places[turn], keys[turn], 2 * reach


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of a byte array in order of at least their first `depth` bytes (default: all)."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    small = _ascending(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, lms)
    if len(lms) < 2:
        return order
    chosen = np.zeros(len(text), bool)
    chosen[lms] = True
    names = _names(text, lms, order[chosen[order]])
    # Each name stands for two bytes at least.
    return _induce(text, small, lms[_order_names(names, (depth or 2 * len(text)) // 2 + 1)])


def shared_with_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in `order` shares its first `length` (8 or more) bytes with the one before it.

    The common prefixes are compared in text order, where neighbours lie close in memory, eight
    bytes at a time.  All suffixes must hold `length` bytes.
    """
    previous = np.full(len(text), -1, np.int32)
    previous[order[1:]] = order[:-1]
    places = np.flatnonzero(previous >= 0)
    words = np.ndarray(len(text) - 7, np.uint64, text.tobytes(), strides=(1,))
    for offset in [*range(0, length - 7, 8), length - 8]:
        places = places[words[places + offset] == words[previous[places] + offset]]
    shared = np.zeros(len(text), bool)
    shared[places] = True
    return shared[order]
