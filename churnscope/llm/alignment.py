"""Alignment of two tokenizers over a corpus, and how often their tokens meet.

Both tokenizers always end a token between a word and the space before the next one, so a text falls
into words that can be tokenized and aligned on their own.  A block of documents therefore works on
each of its distinct words once, however often they occur.  Counting the links and judging them are two
passes over a block; the first hands its tokens on to the second.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window, functions as F

from churnscope.llm import blocks

#: Where both tokenizers end a token: before a space that follows a word and precedes another one.
_CUT = re.compile(r"(?<=\S)(?= \s*\S)")
#: Characters handed to a tokenizer at once.
BATCH_CHARS = 1 << 18
#: Distinct words aligned at once.
BATCH_WORDS = 1 << 15

#: Most text in a block: its distinct words take some 30 times as much while they are aligned.
BLOCK_BYTES = 8 << 20

RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 characters
    stand for themselves, the other bytes for the characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Encoded(NamedTuple):
    """Texts as tokens of both sides."""

    a: np.ndarray  # A ids of all texts in a row
    b: np.ndarray
    valid: np.ndarray  # whether both tokenizers give back the text; others have no ids


class Aligned(NamedTuple):
    """Texts after alignment, as counts per text and flat arrays in the order of the texts."""

    valid: np.ndarray  # whether both tokenizers give back the text
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # of each link, the A id times 2**32 plus the B id
    groups: list[bytes]  # 'a1,a2|b1;a3|b2'


class Aligner:
    """A byte-level tokenizer A and a sentence-piece tokenizer B over the same texts."""

    def __init__(self, a: bytes, b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self._a = tokenizers.Tokenizer.from_str(a.decode())
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b)
        alphabet = _byte_level_alphabet()
        known = self._a.get_vocab()
        self._a_bytes = [b""] * (max(known.values()) + 1)
        for token, number in known.items():
            self._a_bytes[number] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self._a_length, self._b_length = (np.array([len(x) for x in spelled], np.int64) for spelled in (self._a_bytes, self._b_bytes))
        self._whole = any(re.search("[^▁]▁", p) for p in pieces)  # B has tokens that run across a cut

    def words(self, text: str | None) -> list[str]:
        """The stretches of space+text that can be tokenized apart; none for a null or empty text."""
        if not text:
            return []
        return [" " + text] if self._whole else _CUT.split(" " + text)

    def _pieces(self, texts: list[str]) -> Iterator[tuple[int, list[int], list[int]]]:
        """Ids of neighbouring texts, joined and tokenized as one, with the number of texts.

        Where a tokenizer doesn't give the joined text back, its halves are tried on their own, down to
        the single text that is at fault; that one has no ids.
        """
        joined = "".join(texts)
        data, a = joined.encode(), self._a.encode_batch_fast([joined], add_special_tokens=False)[0].ids
        b = self._b.encode(joined[1:])
        if b"".join(map(self._a_bytes.__getitem__, a)) == data == b"".join(map(self._b_bytes.__getitem__, b)):
            yield len(texts), a, b
        elif len(texts) == 1:
            yield 1, [], []
        else:
            yield from self._pieces(texts[: len(texts) // 2])
            yield from self._pieces(texts[len(texts) // 2 :])

    def encode(self, texts: list[str]) -> Encoded:
        """The tokens of texts that begin with a space."""
        a, b, valid, start, size = [], [], np.ones(len(texts), bool), 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            # white space at a text's end belongs together with any that would follow
            if size > BATCH_CHARS or end == len(texts) or text[-1].isspace():
                for number, a_ids, b_ids in self._pieces(texts[start:end]):
                    valid[start : start + number] = bool(a_ids)
                    a.append(np.array(a_ids, np.int64))
                    b.append(np.array(b_ids, np.int64))
                    start += number
                size = 0
        nothing = [np.zeros(0, np.int64)]
        return Encoded(np.concatenate(a or nothing), np.concatenate(b or nothing), valid)

    def align(self, texts: list[str], spell: bool = False, encoded: Encoded | None = None) -> Aligned:
        """Align texts that begin with a space, whose tokens may be known already.

        The tokens of all texts lie on one axis of bytes.  Sorted by start, a group ends wherever a
        token starts at the furthest end reached so far; within a group, every A token is linked with
        the B tokens that overlap it.  Groups are spelled out only on demand.
        """
        a, b, valid = encoded or self.encode(texts)
        text_end = np.cumsum([len(t.encode()) if ok else 0 for t, ok in zip(texts, valid)], dtype=np.int64)
        a_end, b_end = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        a_start, b_start = a_end - self._a_length[a], b_end - self._b_length[b]
        n_a, n_b = (np.diff(np.searchsorted(end, text_end, "right"), prepend=0) for end in (a_end, b_end))
        start, end = np.concatenate((a_start, b_start)), np.concatenate((a_end, b_end))
        text_of = np.concatenate((np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)))
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order])
        opens = np.ones(len(order), bool)
        opens[1:] = start[order][1:] >= reached[:-1]
        n_groups = np.bincount(text_of[order][opens], minlength=len(texts))
        low, high = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
        n = high - low
        first = np.repeat(low - np.cumsum(n) + n, n)
        links = np.repeat(a << 32, n) + b[first + np.arange(len(first))]
        n_links = np.bincount(text_of[: len(a)], n, len(texts)).astype(np.int64)
        groups = []
        if spell:
            group = np.empty(len(order), np.int64)
            group[order] = np.cumsum(opens)
            order = np.lexsort((start, side, group))
            ids, side, group = np.concatenate((a, b))[order], side[order], group[order]
            mark = np.where(np.diff(group, prepend=0) > 0, 0, np.where(np.diff(side, prepend=0) > 0, 1, 2))
            parts = [b";|,"[m : m + 1] + b"%d" % x for m, x in zip(mark.tolist(), ids.tolist())]
            edges = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
            groups = [b"".join(parts[i:j])[1:] for i, j in zip(edges, edges[1:])]
        return Aligned(valid, n_a, n_b, n_groups, n_links, links, groups)


@lru_cache(maxsize=2)
def _loaded(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)


def read_vocabularies(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> tuple[bytes, bytes]:
    """The files of both tokenizers in a folder (default: the one TOKENIZER_DIR names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in (a, b))


def token_groups(docs: DataFrame, vocabularies: tuple[bytes, bytes], *keep: str) -> DataFrame:
    """The aligned groups of every document: (doc_id, the columns `keep`, groups).

    `groups` holds a text like 'a1,a2|b1;a3|b2,b3': the A and B ids of each shortest stretch of bytes
    at whose ends tokens of both sides end.  It is empty if the text is null or empty, or if one of the
    tokenizers doesn't give it back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)  # vocabulary files, of fixed size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(*shared.value)
        for batch in batches:
            spelled = []
            for text in batch.column(0).to_pylist():
                found = aligner.align(aligner.words(text), spell=True)
                spelled.append(b";".join(found.groups).decode() if found.valid.all() else "")
            yield pa.record_batch([*batch.columns[1:], pa.array(spelled, pa.string())], [*batch.schema.names[1:], "groups"])

    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"), *keep)
    return rows.mapInArrow(scan, rows.drop("text").schema.add("groups", "string"))


class _Block(NamedTuple):
    """The distinct words of a block of documents, aligned, and each document as a list of them."""

    words: Aligned
    flat: np.ndarray  # words of all documents, as places in `words`
    ends: np.ndarray  # of each document in `flat`
    valid: np.ndarray  # of each document


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of `values` that end at `ends`."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])


def _distinct_words(aligner: Aligner, texts: list[str | None]) -> tuple[list[list[str]], list[np.ndarray]]:
    """Batches of the distinct words of all texts, in order, and each text as places among them."""
    place: dict[str, int] = {}
    rows = [np.array([place.setdefault(w, len(place)) for w in aligner.words(t)], np.int32) for t in texts]
    distinct = sorted(place)  # the same in both passes, whatever the order of the documents
    rank = np.zeros(len(distinct), np.int32)
    rank[[place[w] for w in distinct]] = np.arange(len(distinct))
    return [distinct[k : k + BATCH_WORDS] for k in range(0, len(distinct) or 1, BATCH_WORDS)], [rank[r] for r in rows]


def _aligned_block(aligner: Aligner, texts: list[str | None], tokens: list[Encoded] | None = None) -> tuple[_Block, list[Encoded]]:
    """A block and the tokens of its words by batch.  With `tokens` from an earlier pass, no word is
    tokenized again and the groups are spelled out."""
    batches, rows = _distinct_words(aligner, texts)
    spell, tokens = tokens is not None, tokens or [aligner.encode(b) for b in batches]
    parts = [aligner.align(b, spell, t) for b, t in zip(batches, tokens, strict=True)]
    words = Aligned(*map(np.concatenate, zip(*(p[:-1] for p in parts))), [g for p in parts for g in p.groups])
    flat, ends = np.concatenate([np.zeros(0, np.int32), *rows]), np.cumsum([len(r) for r in rows], dtype=np.int64)
    return _Block(words, flat, ends, _sums(~words.valid[flat], ends) == 0), tokens


#: Rows of the first pass: an id pair and its links in the block, or the tokens of the n-th batch of words.
_COUNTED = "block int, pair long, n long, a binary, b binary, valid binary"


def _packed(ids: np.ndarray) -> bytes:
    """Ids in two bytes each, or in four if a vocabulary is larger; a first byte tells which."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def link_statistics(docs: DataFrame, vocabularies: tuple[bytes, bytes], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of A and B meet in every document, judged by the whole corpus.

    Two tokens are linked if their bytes overlap.  The count of an id pair is the number of links that
    hold it in all documents.  Returns one row per input row: doc_id; n_a and n_b tokens; n_groups and
    n_links; n_best, the links whose count is the highest of their B id; count_sum over the links; and
    groups_sha256, the digest of the groups as `token_groups` spells them.  Texts that are null, empty
    or not given back by both tokenizers count as having no tokens: zeros and an empty digest.

    Each block of documents counts its links by id pair; Spark adds the counts up and tells every
    block the totals of the pairs it holds.  A block sends a pair once, however often it occurs, and its
    words' tokens to itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)  # vocabulary files, of fixed size
    number, _ = blocks.layout(docs, block_bytes)
    documents = blocks.in_blocks(docs, number)

    def count(table: pa.Table, _: None) -> pa.Table:
        block, tokens = _aligned_block(_loaded(*shared.value), table["text"].to_pylist())
        kept = np.repeat(block.valid, np.diff(block.ends, prepend=0))
        times = np.bincount(block.flat[kept], minlength=len(block.words.valid))
        pairs, which = np.unique(block.words.links, return_inverse=True)
        n = np.zeros(len(pairs), np.int64)
        np.add.at(n, which, np.repeat(times, block.words.n_links))
        rows, nothing = len(pairs) + len(tokens), [None] * len(pairs)
        return pa.table({
            "block": pa.array(np.full(rows, table["block"][0].as_py() if len(table) else 0, np.int32)),
            "pair": pa.concat_arrays([pa.array(pairs), pa.nulls(len(tokens), pa.int64())]),
            "n": np.concatenate((n, np.arange(len(tokens)))),
            "a": pa.array([*nothing, *(_packed(t.a) for t in tokens)], pa.binary()),
            "b": pa.array([*nothing, *(_packed(t.b) for t in tokens)], pa.binary()),
            "valid": pa.array([*nothing, *(t.valid.tobytes() for t in tokens)], pa.binary()),
        })

    def judge(table: pa.Table, answers: pa.Table) -> pa.Table:
        handed_on = answers.filter(answers["pair"].is_null()).sort_by("n")
        answers = answers.filter(answers["pair"].is_valid())
        tokens = [
            Encoded(_unpacked(a), _unpacked(b), np.frombuffer(valid, bool))
            for a, b, valid in zip(*(handed_on[c].to_pylist() for c in ("a", "b", "valid")))
        ]
        block, _ = _aligned_block(_loaded(*shared.value), table["text"].to_pylist(), tokens)
        words, order = block.words, np.argsort(answers["pair"].to_numpy())
        where = order[np.searchsorted(answers["pair"].to_numpy(), words.links, sorter=order)] if len(words.links) else np.zeros(0, np.int64)
        total, best = answers["total"].to_numpy()[where], answers["best"].to_numpy()[where].astype(np.int64)
        link_ends = np.cumsum(words.n_links)
        columns = {"doc_id": table["doc_id"]}
        for name, of_word in (
            ("n_a", words.n_a), ("n_b", words.n_b), ("n_groups", words.n_groups), ("n_links", words.n_links),
            ("n_best", _sums(best, link_ends)), ("count_sum", _sums(total, link_ends)),
        ):
            columns[name] = np.where(block.valid, _sums(of_word[block.flat], block.ends), 0)
        starts = np.concatenate(([0], block.ends))
        columns["groups_sha256"] = [
            hashlib.sha256(b";".join(map(words.groups.__getitem__, block.flat[i:j].tolist()))).hexdigest() if ok and j > i else ""
            for i, j, ok in zip(starts, block.ends, block.valid)
        ]
        return pa.table(columns)

    counted = blocks.conclude(documents, None, count, _COUNTED).checkpoint()
    counts = counted.where("pair IS NOT NULL")
    totals = counts.groupBy("pair").agg(F.sum("n").alias("total"))
    # a B id meets each A id at most once here, so its group is no larger than a vocabulary
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(of_b))
    answers = counts.select("block", "pair").join(totals, "pair")
    tokens = counted.where("pair IS NULL")
    return blocks.conclude(documents, answers.unionByName(tokens, allowMissingColumns=True), judge, RESULT)
