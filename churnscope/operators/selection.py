"""Exact percentiles of several columns at once, without sorting or shuffling any rows.

Every order statistic is closed in by passes of plain aggregates over all columns together.  A sketch
that has room for all values gives it at once.  Of more values, the sketch gives two around it; the
next pass counts the rows below and at both, and collects what lies strictly between if that is little,
else sketches it again.  A value that very many rows share becomes a bound and drops out of the stretch
between, so any distribution ends after a few passes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sketch misses a rank by at most one row in so many, and by none if it has half as many.
ACCURACY = 100_000
# The same where it has no room for all values: one task merges the sketches of all others, so they stay small.
MERGED_ACCURACY = 2_000
# Most values of one stretch that are collected to the driver.
MOST_COLLECTED = 20_000
# Stretches into which a sketch cuts what is still too much to collect.
CUTS = 100


class _Bracket(NamedTuple):
    """An open interval of one column, and the most rows that may lie strictly inside."""

    column: str
    low: float
    high: float
    size: float


def _measures(k: int, b: _Bracket, most: int) -> list[Column]:
    v = F.col(b.column)
    inside = F.when((v > b.low) & (v < b.high), v)
    return [
        F.count_if(v < b.low).alias(f"under{k}"), F.count_if(v <= b.low).alias(f"low{k}"),
        F.count_if(v < b.high).alias(f"high{k}"), F.count_if(v <= b.high).alias(f"upto{k}"),
        (F.array() if b.low == b.high else F.collect_list(inside) if b.size <= most else
         F.percentile_approx(inside, [i / CUTS for i in range(CUTS + 1)], min(ACCURACY, MERGED_ACCURACY))).alias(f"values{k}"),
    ]


def exact_quantiles(df: DataFrame, wanted: Mapping[str, Sequence[float]], most: int = MOST_COLLECTED,
                    count: Mapping[str, int] | None = None, likely: Mapping[str, float] | None = None) -> dict[str, list[float | None]]:
    """Percentiles of each column in `wanted` by linear interpolation at position p × (n − 1).

    `count` holds the number of values of each column, if that is known.  `likely` holds a value of each
    column that its percentiles are likely to equal; one plain pass then tells whether they do.

    NULL and NaN values are skipped; a column without values gives None for each of its percentiles.
    """
    names = {c: f"v{i}" for i, c in enumerate(wanted)}
    number = {c: F.col(c).cast("double") for c in wanted}
    values = df.select(*[F.when(~F.isnan(number[c]), number[c]).alias(v) for c, v in names.items()])
    if count is None:
        counted = values.agg(*map(F.count, names.values())).first()
        count = dict(zip(wanted, counted))
    positions = {c: [p * (count[c] - 1) for p in probs] for c, probs in wanted.items() if count[c]}
    ranks = {c: sorted({f(x) for x in at for f in (math.floor, math.ceil)}) for c, at in positions.items()}
    found: dict[tuple[str, int], float] = {}
    open_: dict[tuple[str, int], _Bracket] = {}
    if not ranks:
        return {c: [None] * len(probs) for c, probs in wanted.items()}
    if likely is not None:
        open_ = {(c, rank): _Bracket(names[c], likely[c], likely[c], 0) for c, at in ranks.items() for rank in at}
    accuracy = {c: ACCURACY if 2 * count[c] < ACCURACY else min(ACCURACY, MERGED_ACCURACY) for c in ranks}
    near = {c: 0 if 2 * count[c] < ACCURACY else 2 / accuracy[c] for c in ranks}
    around = {c: [min(max((r + 0.5) / count[c] + d, 0.0), 1.0) for r in at for d in (-near[c], near[c])] for c, at in ranks.items()}
    sketched = () if open_ else values.agg(*[F.percentile_approx(names[c], around[c], accuracy[c]) for c in ranks]).first()
    for (c, at), bounds in zip(ranks.items(), sketched):
        low, high = dict(zip(at, bounds[::2])), dict(zip(at, bounds[1::2]))
        for rank in at:
            if near[c]:  # neighbouring ranks share a bracket
                bracket = _Bracket(names[c], low.get(rank - 1, low[rank]), high.get(rank + 1, high[rank]), 8 * count[c] / accuracy[c])
                open_[c, rank] = bracket
            else:
                found[c, rank] = low[rank]
    while open_:
        brackets = list(dict.fromkeys(open_.values()))
        row = values.agg(*[m for k, b in enumerate(brackets) for m in _measures(k, b, most)]).first()
        for (c, rank), b in list(open_.items()):
            k = brackets.index(b)
            under, low, high, upto, inside = (row[f"{name}{k}"] for name in ("under", "low", "high", "upto", "values"))
            if under <= rank < low or high <= rank < upto:
                found[c, rank] = b.low if rank < low else b.high
                del open_[c, rank]
            elif rank < under:  # the sketch was further off than it promises
                open_[c, rank] = _Bracket(b.column, -math.inf, b.low, under)
            elif rank >= upto:
                open_[c, rank] = _Bracket(b.column, b.high, math.inf, count[c] - upto)
            elif b.size <= most:
                found[c, rank] = sorted(inside)[rank - low]
                del open_[c, rank]
            else:
                cut = int((rank - low) / (high - low) * CUTS)
                step = (high - low) * 4 / CUTS
                open_[c, rank] = _Bracket(b.column, inside[max(cut - 1, 0)], inside[min(cut + 2, CUTS)], step)

    def between(c: str, position: float) -> float:
        low, high = found[c, math.floor(position)], found[c, math.ceil(position)]
        return low + (high - low) * (position - math.floor(position)) if high != low else low

    return {c: [between(c, x) for x in positions[c]] if c in positions else [None] * len(wanted[c]) for c in wanted}
