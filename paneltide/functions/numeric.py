"""Numeric column expressions: strict parsing, safe ratios, rounding, clamping.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A published figure is a number only if, after removing thousands separators
# and outer white space, it is a plain decimal with an optional exponent.
# Spark's own cast is looser (it reads "1d", "nan" and "inf"), so the cast is
# guarded by this pattern.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters regular expressions call white space (\s): space, tab, line
# feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE``), without a regex."""
    return F.trim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def parse_numeric(c: Column | str) -> Column:
    """Parse published text to DOUBLE; anything that is not a plain number is NULL.

    ``'1,234,000'`` gives 1234000, ``' 12 '`` gives 12 and ``'1e3'`` gives 1000,
    while suppression codes such as ``'(D)'``, empty text, NULL, ``'nan'``,
    ``'inf'``, ``'1d'`` and ``'1_000'`` give NULL.
    """
    text = trim_space(F.replace(_col(c).cast("string"), F.lit(","), F.lit("")))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den * scale`` with NULL (never an error or infinity) for a zero denominator."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio if scale == 1.0 else ratio * F.lit(float(scale))


def _no_negative_zero(c: Column) -> Column:
    # -0.0 + 0.0 is +0.0, so rounded results never carry a negative zero.
    return c + F.lit(0.0)


# Results are first settled to this many decimals, so that a mean or ratio
# that is a tie in exact arithmetic (a mean of 2-decimal prices, say) rounds as
# a tie however the floating-point sum was ordered across tasks.
SETTLE_DIGITS = 9


def _settled(c: Column | str, digits: int) -> Column:
    x = _col(c).cast("double")
    return F.round(x, SETTLE_DIGITS) if digits < SETTLE_DIGITS else x


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the decimal value, as SQL reports do."""
    return _no_negative_zero(F.round(_settled(c, digits), digits))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even on the decimal value, as dataframe exports do."""
    return _no_negative_zero(F.bround(_settled(c, digits), digits))


def clamp_scale(c: Column | str, lo: float, hi: float) -> Column:
    """Map ``[lo, hi]`` onto ``[0, 1]``, clamping values outside; NULL stays NULL."""
    x = _col(c).cast("double")
    scaled = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)))
