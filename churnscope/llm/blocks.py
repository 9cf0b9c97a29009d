"""Documents in even blocks that exchange messages with even shards of a hash space.

A block is a set of whole documents, a shard a range of hash values.  Blocks ask each shard about
the hashes they hold, and each shard answers every block.  A block asks about a value once however
often its documents repeat it, so no value, however common, makes a block or a shard larger.

Every block has something to say to nearly every shard.  Where there are many, their messages travel
in parcels: a block packs one for each range of shards, and a sorting step between them repacks those
of a group of blocks by shard.  A task so sends some FAN_OUT rows, not one for every shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, functions as F

#: Most text in a block: a task holds one block with some ten times its size in arrays.
BLOCK_BYTES = 16 << 20
#: Blocks of a small table, so that its work spreads over many tasks.
LEAST_BLOCKS = 64

#: Most parcels that a task sends, up to the square of this many blocks (some 270 TB of text).
FAN_OUT = 4096

#: The step of a parcel, which holds messages of any steps.
PARCEL = -1

NO_ID = np.iinfo(np.int64).max
MESSAGE = "block int, shard int, step int, data binary"


def layout(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[int, int]:
    """Number of blocks for a table of documents, and the mean bytes of text in each."""
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    number = max(LEAST_BLOCKS, math.ceil(size / block_bytes))
    return number, size // number


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, doc_id, text); a null doc_id counts as larger than all others, a null text as empty."""
    return docs.select(
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def messages(rows: Iterable[tuple[int, int, int, bytes]]) -> pa.Table:
    """A table of messages from (block, shard, step, data) rows."""
    rows = list(rows)
    columns = list(zip(*rows)) if rows else [[], [], [], []]
    return pa.table({
        "block": pa.array(columns[0], pa.int32()), "shard": pa.array(columns[1], pa.int32()),
        "step": pa.array(columns[2], pa.int32()), "data": pa.array(columns[3], pa.binary()),
    })


def received(table: pa.Table, step: int) -> dict[int, bytes]:
    """Messages of one step by the shard that sent them."""
    return {s: d for s, k, d in zip(*(table.column(c).to_pylist() for c in ("shard", "step", "data"))) if k == step}


def _parcels(table: pa.Table, to: str, width: int, fan_out: int) -> pa.Table:
    """Messages from one group of senders, in a parcel for each range of `width` receivers."""
    if not len(table):
        return table
    sender = "block" if to == "shard" else "shard"
    group, ranges = table[sender][0].as_py() // fan_out, table[to].to_numpy() // width
    order = np.argsort(ranges, kind="stable")
    table, ranges = table.take(order), ranges[order]
    edges = np.append(np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges)).tolist()
    rows = []
    for start, end in zip(edges, edges[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table.slice(start, end - start))
        ends = {to: int(ranges[start]), sender: group}
        rows.append((ends["block"], ends["shard"], PARCEL, sink.getvalue().to_pybytes()))
    return messages(rows)


def opened(table: pa.Table | None) -> pa.Table | None:
    """The messages of a table, taken out of their parcels if they came in such."""
    if table is None or "step" not in table.column_names or not len(table) or table["step"][0].as_py() != PARCEL:
        return table
    return pa.concat_tables(pa.ipc.open_stream(data.as_buffer()).read_all() for data in table["data"])


def sent(grouped, work: Callable[..., pa.Table], to: str, number: int) -> DataFrame:
    """Apply `work` to each group (or pair of groups, where cogrouped) and bring its messages to the `number` blocks or shards they are for."""
    if number <= FAN_OUT:
        return grouped.applyInArrow(work, MESSAGE)
    fan_out, width = FAN_OUT, math.ceil(number / FAN_OUT)
    if isinstance(grouped, GroupedData):
        parcels = grouped.applyInArrow(lambda table: _parcels(work(table), to, width, fan_out), MESSAGE)
    else:
        parcels = grouped.applyInArrow(lambda left, right: _parcels(work(left, right), to, width, fan_out), MESSAGE)
    return parcels.groupBy("block", "shard").applyInArrow(lambda table: _parcels(opened(table), to, 1, fan_out), MESSAGE)


def ask(documents: DataFrame, answers: DataFrame | None, question: Callable[[pa.Table, pa.Table | None], pa.Table], number: int) -> DataFrame:
    """Messages to `number` shards: `question` applied to each block's documents and the answers it has so far."""
    if answers is None:
        return sent(documents.groupBy("block"), lambda docs: question(docs, None), "shard", number)
    both = documents.groupBy("block").cogroup(answers.groupBy("block"))
    return sent(both, lambda docs, found: question(docs, opened(found)), "shard", number)


def answer(asked: DataFrame, reply: Callable[[pa.Table], pa.Table], number: int) -> DataFrame:
    """Messages to `number` blocks: `reply` applied to all messages of each shard."""
    return sent(asked.groupBy("shard"), lambda table: reply(opened(table)), "block", number)


def conclude(documents: DataFrame, answers: DataFrame | None, result: Callable[[pa.Table, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """Rows of `schema`: `result` applied to each block's documents and the answers it has."""
    if answers is None:
        return documents.groupBy("block").applyInArrow(lambda docs: result(docs, None), schema)
    both = documents.groupBy("block").cogroup(answers.groupBy("block"))
    return both.applyInArrow(lambda docs, found: result(docs, opened(found)), schema)
