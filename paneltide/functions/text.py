"""Text formatting of report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paneltide.functions.numeric import round_half_up


def format_decimal(c: Column | str, digits: int, prefix: str = "", suffix: str = "") -> Column:
    """Fixed-decimal text, rounded half away from zero; NULL stays NULL.

    Plain ASCII digits with ``-`` for negatives and no grouping separators.
    """
    x = F.col(c) if isinstance(c, str) else c
    body = F.format_string(f"%.{digits}f", round_half_up(x, digits))
    return F.when(x.isNotNull(), F.concat(F.lit(prefix), body, F.lit(suffix)))


def format_grouped(c: Column | str, digits: int = 0) -> Column:
    """Number text with comma thousands separators; NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNotNull(), F.format_number(round_half_up(x, digits), digits))
