"""Reusable column expressions: exact lookups, guarded ratios, rounding and display formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_of(c, values: Sequence[str]) -> Column:
    """1-based position of the value in `values` on an exact match (case and spaces count), else NULL."""
    expr = None
    for i, v in enumerate(values, start=1):
        expr = (F.when(_col(c) == F.lit(v), F.lit(i)) if expr is None
                else expr.when(_col(c) == F.lit(v), F.lit(i)))
    return expr.cast("int")


def safe_ratio(num, den, default: float | None = 0.0) -> Column:
    """num / den when den > 0, else `default`; never raises under ANSI mode."""
    d = F.lit(None).cast("double") if default is None else F.lit(float(default))
    return F.when(_col(den) > 0, _col(num) / _col(den)).otherwise(d)


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def round_half_even(c, digits: int = 2) -> Column:
    """Round half to even on the scaled value: rint(x × 10^d) / 10^d, so 0.125 gives 0.12.

    The scaled value is first snapped to 9 decimals, which removes the last-bit noise of
    floating sums and means, so a mean that is exactly on a tie (279/600 = 0.465) rounds the
    same whatever order its terms were added in.
    """
    scale = float(10 ** digits)
    return F.rint(F.round(_col(c) * scale, 9)) / scale


def format_int(c) -> Column:
    """Truncated integer with comma thousands separators; 'N/A' for NULL."""
    return F.coalesce(F.format_number(_col(c).cast("long"), 0), F.lit("N/A"))


def format_dollars(c) -> Column:
    """'$' and the value rounded to whole dollars with comma separators; 'N/A' for NULL."""
    return F.coalesce(F.concat(F.lit("$"), F.format_number(_col(c), 0)), F.lit("N/A"))


def format_percent(c, digits: int = 1) -> Column:
    """The share × 100 with `digits` decimals and '%'; 'N/A' for NULL."""
    return F.coalesce(F.concat(F.format_number(_col(c) * 100, digits), F.lit("%")), F.lit("N/A"))
