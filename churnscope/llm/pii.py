"""Personal data in texts: exact patterns, and a linear-chain conditional random field beside them."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.pii_examples import LABELLED_LINES

Span = tuple[str, int, int]  # kind, start, end in code points, end exclusive

BASE_KINDS = ("email", "ip", "card", "phone")
CLEAN = "clean"

# Possessive repeats and the look-behind keep every scan linear on endless runs of digits; a run
# can't match from its middle if it didn't from its start.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
_PLAIN = re.compile(r"([A-Z]?)[^\W\d_A-Z]{1,50}+([^\w\s:=]{0,3})")
_PIECE = re.compile(r"\S.{0,200000}\S*", re.DOTALL)  # long texts are split into words piece by piece


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from each @ outwards: what stands before it can hold no other @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, by kind and then by start.

    Matches of a kind are leftmost and don't overlap; one that fails its check (IP parts up to
    255, 13 to 19 card digits with a right check digit, 9 to 15 phone digits) is dropped whole.
    """
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _shape_features(word: str) -> list[str]:
    """Features of a word's own form."""
    shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", word[:64])))
    runs = re.sub(r"(.)\1+", r"\1", shape)
    digits, letters = shape.count("9"), shape.count("a") + shape.count("A")
    size = min(len(word), 40) // 4
    field = re.match(r"\W*(\w{2,24})[=:].", word)
    return [
        "bias", f"runs={runs}", f"size={size}", f"digits={min(digits, 12)}", f"turns={min(len(runs), 8)}",
        f"both={digits > 0 and letters > 0}:{size > 2}", f"upper={shape.count('A') > 2}:{size > 2}",
        f"signs={''.join(sorted({c for c in shape if c not in 'aA9'}))[:6]}", f"field={field[1].lower() if field else ''}",
    ]


def _cue(word: str) -> str:
    """A word as a hint to what follows; a colon or the end of a sentence stays."""
    return word[:32].lower().strip(",;\"'()")


def _content(word: str) -> int:
    """How a word is taken up by a hint: its digits up to 6; without any, 7 when it begins with a capital, else 0."""
    return min(sum(map(word[:64].count, "0123456789")), 6) or 7 * ("A" <= word[:1] <= "Z")


def _following(word: str) -> str:
    return "9" if _DIGIT.search(word[:64]) else word[:12].lower()


def word_features(words: list[str], at: int) -> list[str]:
    """Features of one word of a text: its shape, the two words before it and the one after."""
    earlier, before, word, after = ["", "", *words, ""][at : at + 4]
    cue = _cue(before)
    return [*_shape_features(word), f"cue={cue}", f"cue={cue}:{_content(word)}", f"earlier={_cue(earlier)}", f"next={_following(after)}"]


class _Codes(dict):
    """Codes of the words seen so far, each worked out at its first use."""

    def __init__(self, tagger: Tagger):
        self.tagger = tagger

    def __missing__(self, word: str) -> int:
        code = self[word] = self.tagger.code(word)
        return code


class Tagger:
    """A linear-chain conditional random field over the words of a text.

    `features` names the rows of `emission` (features x kinds); `transition` is kinds x kinds, and
    kind 0 is clean.  What a word adds to its own score and to its neighbours' is looked up once per
    distinct word and then kept, so that whole texts are scored by numpy.
    """

    KEPT_WORDS = 100_000
    KEPT_FORMS = 20_000
    SLICE = 1 << 15  # words scored at once

    def __init__(self, kinds: list[str], features: dict[str, int], emission: np.ndarray, transition: np.ndarray):
        self.kinds, self.features, self.emission, self.transition = kinds, features, emission, transition
        known = {name.split("=", 1)[1] for name in features if name.startswith(("cue=", "earlier="))}
        self._cues = {cue: i for i, cue in enumerate(sorted(known), 1)}
        self._nexts = {name[5:]: i for i, name in enumerate((n for n in features if n.startswith("next=")), 1)}
        names = ["\0", *self._cues]  # place 0 stands for all unknown words
        self._before = np.array([[self._sum([f"cue={c}", f"cue={c}:{d}"]) for d in range(8)] for c in names])
        self._earlier = np.array([self._sum([f"earlier={c}"]) for c in names])
        self._after = np.array([self._sum([f"next={n}"]) for n in ["\0", *self._nexts]])
        # the most that two transitions can gain by giving a word each kind instead of clean
        gain = (transition - transition[:, :1]).max(0) + (transition - transition[:1]).max(1)
        self._margin = gain[1:]
        self._codes = _Codes(self)
        self._forms: dict[tuple, int] = {}
        self._own: list[np.ndarray] = []

    def __reduce__(self):
        return Tagger, (self.kinds, self.features, self.emission, self.transition)

    def _sum(self, names: list[str]) -> np.ndarray:
        return self.emission[[self.features[n] for n in names if n in self.features]].sum(0)

    def _form(self, key: tuple, word: str) -> int:
        """Number of a word's form; words with equal `key` have equal shape features."""
        if key not in self._forms:
            self._forms[key] = len(self._own)
            self._own.append(self._sum(_shape_features(word)))
        return self._forms[key]

    def code(self, word: str) -> int:
        """A word's form (from bit 40), place as a hint (16 to 35), content (36 to 39) and place as a follower."""
        plain = _PLAIN.fullmatch(word)
        form = self._form((plain[1] != "", plain[2], min(len(word), 40) // 4) if plain else tuple(_shape_features(word)), word)
        content = 7 * (plain[1] != "") if plain else _content(word)
        after = self._nexts.get(word[:12].lower() if plain else _following(word), 0)
        return form << 40 | content << 36 | self._cues.get(_cue(word), 0) << 16 | after

    def tag(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """(word number, kind) of all words that aren't clean on the best path through each text.

        Texts begin and end beside clean words.  A word whose score for clean leads by more than any
        two transitions could make up is clean on every best path, so Viterbi runs between those.
        """
        if len(self._forms) > self.KEPT_FORMS:
            for kept in (self._codes, self._forms, self._own):
                kept.clear()
        code, edge = self._codes.__getitem__, self._codes[""]
        parts, starts, length = [np.full(2, edge)], [], 2
        for text in texts:
            starts.append(length)
            for piece in _PIECE.finditer(text):
                if len(self._codes) > self.KEPT_WORDS:
                    self._codes.clear()  # codes in use stay valid, as forms keep their numbers
                parts.append(np.fromiter(map(code, piece[0].split()), np.int64))
                length += len(parts[-1])
            parts.append(np.full(2, edge))
            length += 2
        words, own = np.concatenate(parts), np.array(self._own)
        places, scores = [], []
        for low in range(2, length - 1, self.SLICE):
            at = np.arange(low, min(low + self.SLICE, length - 1))
            word, hint = words[at], words[low - 2 : at[-1]] >> 16 & 0xFFFFF
            score = own[word >> 40] + self._before[hint[1:], word >> 36 & 15]
            score += self._earlier[hint[:-1]] + self._after[words[at + 1] & 0xFFFF]
            doubtful = (word != edge) & (score[:, 1:] + self._margin >= score[:, :1]).any(1)
            places.append(at[doubtful])
            scores.append(score[doubtful])
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        if not sum(map(len, places)):
            return found
        at = np.concatenate(places)
        first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
        kinds = viterbi(np.concatenate(scores), first, np.diff(first, append=len(at)), self.transition)
        marked = np.flatnonzero(kinds)
        rows = np.searchsorted(starts, at[marked], "right") - 1
        for row, place, kind in zip(rows.tolist(), at[marked].tolist(), kinds[marked].tolist()):
            found[row].append((place - starts[row], kind))
        return found


def viterbi(score: np.ndarray, first: np.ndarray, length: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Best kind of each word of many runs at once, each run with clean words on both sides.

    `score` holds the runs' words one after the other; runs of like length are decoded together.
    """
    kinds = np.zeros(len(score), np.int64)
    scale = np.ceil(np.log2(length))
    for one in np.unique(scale):
        start, size = first[scale == one], length[scale == one]
        best, back, stay = transition[0] + score[start], [], np.arange(len(transition), dtype=np.int8)
        for i in range(1, size.max()):
            reach, on = best[:, :, None] + transition, (i < size)[:, None]
            back.append(np.where(on, reach.argmax(1).astype(np.int8), stay))
            best = np.where(on, reach.max(1) + score[start + np.minimum(i, size - 1)], best)
        at = (best + transition[:, 0]).argmax(1)
        for i in range(size.max() - 1, -1, -1):
            on = i < size
            kinds[start[on] + i] = at[on]
            if i:
                at = back[i - 1][np.arange(len(at)), at]
    return kinds


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def _parse(line: str) -> tuple[list[str], list[str]]:
    """Words and their kinds; a marked span may hold several words."""
    words, kinds = [], []
    for kind, marked, plain in re.findall(r"\[(\w+):([^\]]*)\]|(\S+)", line):
        parts = (marked or plain).split()
        words += parts
        kinds += [kind or CLEAN] * len(parts)
    return words, kinds


def train(lines: Iterable[str] = LABELLED_LINES, steps: int = 400, decay: float = 0.01) -> Tagger:
    """Fit the tagger by gradient ascent on the likelihood of a small labelled table.

    Each line is a text whose marked spans read `[kind:text]`.
    """
    rows = [_parse(line) for line in lines]
    kinds = [CLEAN, *sorted({k for _, tags in rows for k in tags} - {CLEAN})]
    names: dict[str, int] = {}
    longest, number = max(len(w) for w, _ in rows), len(rows)
    seen = [[[names.setdefault(f, len(names)) for f in word_features(ws, i)] for i in range(len(ws))] for ws, _ in rows]
    active = np.zeros((number, longest, len(names)), dtype=np.float32)
    gold, mask = np.zeros((number, longest, len(kinds))), np.zeros((number, longest))
    for r, (_, tags) in enumerate(rows):
        for i, tag in enumerate(tags):
            active[r, i, seen[r][i]] = 1
            gold[r, i, kinds.index(tag)] = mask[r, i] = 1
    pairs = np.einsum("rik,ril->kl", gold[:, :-1], gold[:, 1:])
    emission, transition = np.zeros((len(names), len(kinds))), np.zeros((len(kinds), len(kinds)))
    flat = active.reshape(-1, len(names))
    speed = [np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)]
    for _ in range(steps):
        score = (flat @ emission).reshape(number, longest, -1)
        ahead, back = [score[:, 0]], [np.zeros_like(score[:, 0])]
        for i in range(1, longest):
            step = score[:, i] + _log_sum(ahead[-1][:, :, None] + transition, 1)
            ahead.append(np.where(mask[:, i, None] > 0, step, ahead[-1]))
        for i in range(longest - 1, 0, -1):
            step = _log_sum(transition + (score[:, i] + back[0])[:, None, :], 2)
            back.insert(0, np.where(mask[:, i, None] > 0, step, back[0]))
        total = _log_sum(ahead[-1], 1)
        ahead, back = np.stack(ahead, 1), np.stack(back, 1)
        single = np.exp(ahead + back - total[:, None, None]) * mask[:, :, None]
        double = np.exp(ahead[:, :-1, :, None] + transition + (score + back)[:, 1:, None, :] - total[:, None, None, None]) * mask[:, 1:, None, None]
        slopes = [flat.T @ (gold - single).reshape(-1, len(kinds)) - decay * emission, pairs - double.sum((0, 1)) - decay * transition]
        for weights, slope, past in zip((emission, transition), slopes, speed):
            past += slope**2
            weights += 0.3 * slope / np.sqrt(past)
    return Tagger(kinds, names, emission, transition)


def find_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """All spans of each text: the exact patterns', then the tagger's words that touch none of those."""
    found = [base_spans(t) for t in texts]
    for text, spans, tags in zip(texts, found, tagger.tag(texts)):
        if not tags:
            continue
        taken = sorted((a, b) for _, a, b in spans)
        starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        kinds, extra = dict(tags), []
        for number, word in enumerate(islice(_WORD.finditer(text), tags[-1][0] + 1)):
            if number in kinds:
                before = bisect_left(starts, word.end())
                if not before or ends[before - 1] <= word.start():
                    extra.append((tagger.kinds[kinds[number]], *word.span()))
        spans += sorted(extra)
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data of every document: one row per input row, null texts count as empty.

    Columns: doc_id; n_email, n_ip, n_card, n_phone; base_sha256, the digest of the exact
    patterns' spans; spans, all spans as kind:start:end joined by commas.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # fitted on a small table
    names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([t or "" for t in batch.column(1).to_pylist()], shared.value)
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
            digests = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base]
            yield pa.record_batch([batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(_joined, found), pa.string())], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The documents with each span of personal data in `text` replaced by its kind, like `<email>`.

    All columns and rows stay; a column n_chars, if there is one, follows the new text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    at = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(find_spans([t or "" for t in texts], shared.value)):
                parts, done = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if end > done:
                        parts += [texts[row][done:start], f"<{kind}>"] if start >= done else []
                        done = end
                if parts:
                    texts[row] = "".join(parts) + texts[row][done:]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    cleaned = docs.mapInArrow(scan, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
