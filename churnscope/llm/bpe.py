"""Byte-level BPE encoding and decoding of whole texts by tree reduction."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType

#: How the vocabulary's authors split a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Between a character that is no white space and a space or line feed, a piece always ends, whatever
#: stands further left or right: text cut there encodes to the same ids as the whole.
_BREAK = re.compile(r"(?<=\S)(?=[ \n])")

#: White space too long for the library's pattern, which needs stack space for each character.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{4096,}")

LEAF_CHARS = 1024


class Part(NamedTuple):
    """An encoded stretch of text: ids between its first and last safe break, raw text outside."""

    head: str
    ids: list[int] | None  # None: no safe break inside, all text is in head
    tail: str


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._bytes = {rank: token for token, rank in table.items()}

    def _encode(self, text: str) -> list[int]:
        """Ids of a text.  Of a long run of white space, all but the last character are one piece, or the
        whole run at the text's end, as the split pattern has it."""
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._library.encode_ordinary(text[start : run.start()])
            ids += self._library._encode_single_piece(text[run.start() : end])
            start = end
        return ids + self._library.encode_ordinary(text[start:]) if start else self._library.encode_ordinary(text)

    def _leaf(self, text: str) -> Part:
        first = _BREAK.search(text)
        if not first:
            return Part(text, None, "")
        start, end = first.start(), max(text.rfind(" "), text.rfind("\n"))
        while end > start and text[end - 1].isspace():
            end = max(text.rfind(" ", start, end), text.rfind("\n", start, end))
        return Part(text[:start], self._encode(text[start:end]), text[end:])

    def _join(self, left: Part, right: Part) -> Part:
        """Re-encode only the window between the last safe break on the left and the first on the right."""
        if left.ids is None and right.ids is None:
            return self._leaf(left.head + right.head)
        if left.ids is None:
            return Part(left.head + right.head, right.ids, right.tail)
        if right.ids is None:
            return Part(left.head, left.ids, left.tail + right.head)
        return Part(left.head, left.ids + self._encode(left.tail + right.head) + right.ids, right.tail)

    def _reduce(self, text: str) -> Part:
        if len(text) <= LEAF_CHARS:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(self._reduce(text[:middle]), self._reduce(text[middle:]))

    def encode(self, text: str) -> list[int]:
        """Ids of a text: halves are encoded on their own and joined at their boundary."""
        if len(text) <= LEAF_CHARS:
            return self._encode(text)
        head, ids, tail = self._reduce(text)
        return self._encode(head) + (ids or []) + self._encode(tail)

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a list of ids: the decoded halves one after the other."""
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _loaded(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a tokenizer folder (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, *keep: str) -> DataFrame:
    """Token ids of every document: (doc_id, ids array<int>) with the columns `keep` beside them.

    One row per input row; null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, of fixed size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        for batch in batches:
            ids = [np.array(bpe.encode(t.as_py() or ""), dtype=np.int32) for t in batch.column(0)]
            yield pa.record_batch([*batch.columns[1:], pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names[1:], "ids"])

    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"), *keep)
    return rows.mapInArrow(scan, rows.drop("text").schema.add("ids", ArrayType(IntegerType())))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every document and digest both: one row per input row.

    Columns: doc_id; n_tokens; ids_sha256 over the ids as little-endian unsigned 32-bit integers;
    decoded_sha256 over the decoded bytes.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
