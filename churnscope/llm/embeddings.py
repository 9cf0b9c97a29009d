"""Near-duplicate vectors by sorted random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.graph import connected_components
from churnscope.session import checkpoint_dir

COSINE = 0.95
#: Neighbours that a vector is compared with in each pass, in sort order.
WINDOW = 32
#: Chance that no pass brings a pair at exactly the threshold together.
MISS = 0.02
#: Members of a group of linked vectors that one task compares with as many others.
GROUP_PART = 1024
PACKS = 4096

_HASH_BITS = 62
_SORTED = "src long, dst long, edge int, pass int, dim int, mark long, vec_id long, vector array<float>"


def pass_count(planes: float, cosine: float = COSINE, miss: float = MISS) -> int:
    """Passes after which a pair at the threshold has met with chance 1 - miss.

    Two such vectors agree on a random hyperplane with chance 1 - angle / pi, and stand in one
    window once they agree on `planes` leading hyperplanes, enough to leave no more than a window of
    others.
    """
    met = (1 - math.acos(cosine) / math.pi) ** max(planes, 0)
    return max(1, math.ceil(math.log(miss) / math.log1p(-met))) if met < 1 else 1


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _usable(vector: str = "vector"):
    """Not null or empty, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _window_links(dims: np.ndarray, passes: np.ndarray, ids: np.ndarray, vectors: list, cosine: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at the threshold or above among rows at most `window` places apart in one pass."""
    src, dst = [], []
    edges = np.flatnonzero(np.append(True, (np.diff(dims) != 0) | (np.diff(passes) != 0)))
    for start, end in zip(edges, [*edges[1:], len(ids)]):
        rows, own = _unit(vectors[start:end]), ids[start:end]
        for step in range(1, min(window, end - start - 1) + 1):
            near = np.flatnonzero(np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= cosine)
            src.append(own[near])
            dst.append(own[near + step])
    return (np.concatenate(src), np.concatenate(dst)) if src else (ids[:0], ids[:0])


def _crowding(dims: np.ndarray, passes: np.ndarray, marks: np.ndarray, vectors: list, cosine: float, window: int) -> np.ndarray:
    """For each row whose window ends at a vector that it is not linked with: the number of leading
    hyperplanes on which all rows of that window agree."""
    same = np.flatnonzero((dims[:-window] == dims[window:]) & (passes[:-window] == passes[window:]))
    apart = np.zeros(len(same), bool)
    for dim in np.unique(dims[same]):
        here = np.flatnonzero(dims[same] == dim)
        left, right = (_unit([vectors[i] for i in side]) for side in (same[here], same[here] + window))
        apart[here] = np.einsum("ij,ij->i", left, right) < cosine
    differ = marks[same[apart]] ^ marks[same[apart] + window]
    return _HASH_BITS - np.frompyfunc(int.bit_length, 1, 1)(differ.astype(object)).astype(np.int64)


def _runs(found: DataFrame, window: int) -> DataFrame:
    """(edge, run) of every cut: cuts with fewer than a window of rows between them share a run."""
    sizes = {r["src"]: r["count"] for r in found.where("edge >= 0 AND edge = src").groupBy("src").count().collect()}  # one number a range
    run, runs = 0, []
    for cut in range(max(sizes, default=-1) + 2):
        run = run if sizes.get(cut - 1, 0) < window else cut
        runs.append((cut, run))
    return found.sparkSession.createDataFrame(runs, "edge int, run int")


def window_links(vectors: DataFrame, passes: range, cosine: float = COSINE, window: int = WINDOW, seed: int = 42) -> tuple[DataFrame, int]:
    """Links (src, dst) between near vectors, found in the numbered sorted passes, and the crowding.

    `vectors` holds vec_id and vector, usable ones only.  Each pass orders the vectors by the signs
    of their projections on random directions, read as one number, and compares every vector with
    the `window` next ones.  The order is cut into ranges that are sorted apart; the rows at both
    sides of a cut are compared in a second step, across short ranges too.

    The crowding is the number of leading hyperplanes on which a window of vectors still agrees, for
    all but a twentieth of the vectors that are not linked through their window.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(_HASH_BITS - 1, -1, -1, dtype=np.int64)
        planes: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            dims = np.array([len(v) for v in batch.column(1)])
            for dim in np.unique(dims):
                part = batch.take(pa.array(np.flatnonzero(dims == dim)))
                unit = _unit(part.column(1).to_pylist())
                for k in passes:
                    if (dim, k) not in planes:
                        planes[dim, k] = np.random.default_rng([seed, int(dim), k]).standard_normal((int(dim), _HASH_BITS))
                    marks = (unit @ planes[dim, k] > 0) @ powers
                    yield pa.record_batch(
                        [pa.array(np.full(len(marks), k, np.int32)), pa.array(np.full(len(marks), dim, np.int32)), pa.array(marks), part.column(0), part.column(1)],
                        ["pass", "dim", "mark", "vec_id", "vector"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links inside a range.  Its first and last rows come back too, with the number of the cut
        beside them as `edge` and that of the range as `src`; and the crowding d, as -1 - d in `edge`."""
        from pyspark import TaskContext

        part, held, first = TaskContext.get().partitionId(), None, None
        names = ["pass", "dim", "mark", "vec_id", "vector"]
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.float32()))

        def edge(table: pa.Table, cut: int) -> pa.Table:
            here = pa.array([part] * len(table), pa.int64())
            return pa.table([here, pa.nulls(len(table), pa.int64()), pa.array([cut] * len(table), pa.int32()), *table.columns], ["src", "dst", "edge", *names])

        for batch in batches:
            table = pa.Table.from_batches([batch]).select(names)
            table = table if held is None else pa.concat_tables([held, table])
            if first is None or len(first) < window:
                first = table.slice(0, window)
            dims, numbers, marks, ids = (table.column(c).to_numpy() for c in ("dim", "pass", "mark", "vec_id"))
            rows = table.column("vector").to_pylist()
            src, dst = _window_links(dims, numbers, ids, rows, cosine, window)
            depth, times = np.unique(_crowding(dims, numbers, marks, rows, cosine, window), return_counts=True)
            edges = np.append(np.zeros(len(src), np.int32), -1 - depth).astype(np.int32)
            columns = [pa.array(np.append(src, times)), pa.array(np.append(dst, times)), pa.array(edges, mask=np.arange(len(edges)) < len(src))]
            yield pa.record_batch(columns + [pa.nulls(len(edges), t) for t in types], ["src", "dst", "edge", *names])
            held = table.slice(max(0, len(table) - window))
        if held is not None:
            for table in (edge(first, part), edge(held, part + 1)):
                yield from table.combine_chunks().to_batches()

    def across(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("dim", "pass", "mark", "vec_id")])
        dims, numbers, ids = (table.column(c).to_numpy() for c in ("dim", "pass", "vec_id"))
        # all rows of a short range stand on both of its sides
        once = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(numbers) != 0) | (np.diff(dims) != 0))) if len(ids) else []
        rows = table.column("vector").take(pa.array(once, pa.int64())).to_pylist()
        src, dst = _window_links(dims[once], numbers[once], ids[once], rows, cosine, window) if len(rows) else (ids, ids)
        return pa.table({"src": src, "dst": dst})

    order = ["dim", "pass", "mark", "vec_id"]
    ranges = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = (
        vectors.select("vec_id", "vector").mapInArrow(project, "pass int, dim int, mark long, vec_id long, vector array<float>")
        .repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .mapInArrow(compare, _SORTED).checkpoint()
    )
    cuts = found.where("edge >= 0").join(F.broadcast(_runs(found, window)), "edge").drop("edge").groupBy("run").applyInArrow(across, "src long, dst long")
    crowds = sorted((-1 - r["edge"], r["rows"]) for r in found.where("edge < 0").groupBy("edge").agg(F.sum("src").alias("rows")).collect())
    rest, crowding = sum(n for _, n in crowds) * 0.95, 0
    for depth, n in crowds:
        if rest > 0:
            crowding = depth
        rest -= n
    return found.where("edge IS NULL").select("src", "dst").union(cuts).where("src <> dst").distinct(), crowding


def _near_links(vectors: DataFrame, number: int, cosine: float, window: int, passes: int | None) -> DataFrame:
    """Links of as many passes as evenly spread vectors need, and of more where they are crowded."""
    enough = passes or pass_count(math.log2(max(number, 2) / window) + 1, cosine)
    links, crowding = window_links(vectors, range(enough), cosine, window)
    needed = pass_count(crowding + 1, cosine)
    if passes or needed <= enough:
        return links
    return links.union(window_links(vectors, range(enough, needed), cosine, window)[0]).distinct()


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """Exact number of vectors linked to each member of a group: (vec_id, n_links), copies counted.

    `members` holds component, vec_id, vector and copies.  A large group is cut into parts, and each
    two parts are compared in a task of their own, which counts links but never lists them.  Small
    groups share tasks.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / GROUP_PART).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    placed = members.join(sizes, "component").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    task = F.when(F.col("parts") == 1, F.struct(F.pmod(F.xxhash64("component"), F.lit(PACKS)).alias("group"), F.lit(-1).alias("a"), F.lit(-1).alias("b")))
    task = task.otherwise(F.struct(F.col("component").alias("group"), F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b")))

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        groups, parts = table["component"].to_numpy(), table["mine"].to_numpy()
        copies, vectors = table["copies"].to_numpy(), table["vector"].to_pylist()
        links, edges = np.zeros(len(table), np.int64), np.flatnonzero(np.diff(groups, prepend=~groups[:1]))
        for start, end in zip(edges, [*edges[1:], len(groups)]):
            rows, own, weight = _unit(vectors[start:end]), parts[start:end], copies[start:end]
            sides = np.unique(own)
            for left in sides:
                right = sides[-1] if left == sides[0] else sides[0]
                a, b = np.flatnonzero(own == left), np.flatnonzero(own == right)
                near = rows[a] @ rows[b].T >= cosine
                if left == right:
                    np.fill_diagonal(near, False)
                links[start + a] = near @ weight[b]
        return pa.table({"vec_id": table["vec_id"], "n_links": links})

    tasks = placed.select(task.alias("task"), "component", "vec_id", "vector", "copies", "mine").select("task.*", "component", "vec_id", "vector", "copies", "mine")
    return tasks.groupBy("group", "a", "b").applyInArrow(count, "vec_id long, n_links long").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_duplicates(vectors: DataFrame, vector: str = "embedding", cosine: float = COSINE, window: int = WINDOW, passes: int | None = None) -> DataFrame:
    """Groups of near-duplicate vectors: one row per input row.

    Columns: vec_id; n_links, the other vectors at a cosine of at least `cosine`; component_id, the
    smallest vec_id that links reach, itself included; kept, whether that is the row's own.  Vectors
    that are null, empty or zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  Equal vectors are compared once and count as many times as they
    occur.

    Sorted passes find the links that hold a group together; a pair at the threshold is missed by all
    passes with a chance of about MISS, one that is nearer hardly ever.  The first passes measure how
    crowded the vectors are, which decides on the number of further ones.  Links inside a group are then counted
    exactly, which takes a comparison of every two members of the group.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
    usable = rows.where(_usable())
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    marks = distinct.select(F.col("first_id").alias("vec_id"), "vector")
    groups = connected_components(_near_links(marks, distinct.count(), cosine, window, passes))
    members = groups.withColumnRenamed("node", "first_id").join(distinct, "first_id")
    links = _count_links(members.withColumnRenamed("first_id", "vec_id"), cosine).withColumnRenamed("vec_id", "first_id")
    found = (
        distinct.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").join(links, "first_id", "left")
        .select("vector", F.coalesce("component", "first_id").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = usable.join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~_usable()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
