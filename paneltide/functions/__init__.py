"""Column expressions and small numeric helpers."""

from paneltide.functions.numeric import (
    NUMBER_PATTERN,
    clamp_scale,
    parse_numeric,
    round_half_even,
    round_half_up,
    safe_ratio,
    trim_space,
)
from paneltide.functions.text import format_decimal, format_grouped

__all__ = [
    "NUMBER_PATTERN",
    "clamp_scale",
    "format_decimal",
    "format_grouped",
    "parse_numeric",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "trim_space",
]
