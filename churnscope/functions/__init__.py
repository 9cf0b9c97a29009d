"""Column expressions shared by the operators; all are built-in Spark functions, no UDFs."""

from churnscope.functions.expressions import (
    code_of,
    format_dollars,
    format_int,
    format_percent,
    round_half_even,
    safe_ratio,
    zero_if_null,
)

__all__ = [
    "code_of",
    "format_dollars",
    "format_int",
    "format_percent",
    "round_half_even",
    "safe_ratio",
    "zero_if_null",
]
