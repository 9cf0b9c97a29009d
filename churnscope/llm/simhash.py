"""SimHash fingerprints of documents and the groups of near-equal ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.graph import connected_components
from churnscope.session import checkpoint_dir

SEED = 42
#: Most fingerprints of one variant that are compared with each other; larger groups are cut further.
PAIRWISE = 64


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set when over half of the shingle hashes set it.

    Shingles are runs of `shingle` ASCII-lower-cased words, repeats included; a text with fewer
    words is one shingle, a text with none (or null) has the fingerprint zero.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, fingerprint long"
    )


def _variants(rows: DataFrame, width: int) -> DataFrame:
    """Every row under the one-wildcard variants of the next two segments of `width` bits.

    A row's `known` bits are those it is compared on and `value` is what they hold; its next segments
    start at bit `at`.  `used` marks wildcards in which two rows must differ to count as met here:
    rows that agree on a whole segment share all its variants but meet only in the first.
    """
    signed = lambda bits: F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")
    cuts = []
    for start, other in ((0, width), (width, 0)):
        for hole in range(start, start + width):
            known = (((1 << width) - 1) << start) ^ (1 << hole)
            used = 1 << hole if hole > start else 0
            cuts.append(F.struct(signed(known).alias("known"), signed(used).alias("used"), F.lit(other).alias("at")))
    return rows.select("fingerprint", "known", "used", "at", F.explode(F.array(*cuts)).alias("cut")).select(
        "fingerprint",
        F.expr("known | shiftleft(cut.known, at)").alias("known"),
        F.expr("used | shiftleft(cut.used, at)").alias("used"),
        F.expr("at + cut.at").alias("at"),
    ).withColumn("value", F.col("fingerprint").bitwiseAND(F.col("known")))


def near_fingerprints(marks: DataFrame) -> DataFrame:
    """Every pair (src, dst) of distinct fingerprints at 2 or fewer differing bits, src the smaller.

    `marks` holds distinct fingerprints.  Of the two 32-bit segments of such a pair, one differs by
    at most one bit, so the two share a variant of it in which that bit is a wildcard.  An equality
    join on the variants brings them together, and their bits are then compared.  Where more than
    PAIRWISE fingerprints share a variant, the segment they were not compared on is cut in two in
    the same way: again one half differs by at most one bit.  After three cuts 2,048 fingerprints at
    most can share a variant, so no group grows with the table.  A pair may come more than once.
    """
    checkpoint_dir(marks.sparkSession)
    rows = marks.select("fingerprint", F.lit(0).cast("long").alias("known"), F.lit(0).cast("long").alias("used"), F.lit(0).alias("at"))
    links = None
    for width in (32, 16, 8):
        variants = _variants(rows, width)
        shared = variants.groupBy("known", "value").agg(F.count("*").alias("n")).where("n > 1")
        met = variants.join(shared, ["known", "value"]).checkpoint()
        few = met if width == 8 else met.where(F.col("n") <= PAIRWISE)
        left = few.select("known", "value", "used", F.col("fingerprint").alias("src"))
        right = few.select("known", "value", F.col("fingerprint").alias("dst"))
        differ = F.col("src").bitwiseXOR(F.col("dst"))
        found = left.join(right, ["known", "value"]).where(
            (F.col("src") < F.col("dst")) & (F.bit_count(differ) <= 2) & (differ.bitwiseAND(F.col("used")) == F.col("used"))
        ).select("src", "dst")
        links = found if links is None else links.union(found)
        rows = met.where(F.col("n") > PAIRWISE)
        if rows.isEmpty():
            break
    return links


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    Documents link at 2 or fewer differing fingerprint bits; component_id is the smallest doc_id
    that links reach, itself included.  The result has one row per input row.  Null and empty
    texts share the fingerprint zero and link like any other; a null doc_id is never the smallest.
    Copies share a fingerprint and count once in the search, however many there are.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_fingerprints(marks.select("fingerprint")))
    grouped = marks.join(groups, marks["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_mark = grouped.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(of_mark, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
