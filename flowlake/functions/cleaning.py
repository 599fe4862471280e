"""Cell cleaning and exact number parsing, as Spark column expressions (JVM side, codegen'd).

A cell is cleaned by stripping outer white space, then deleting every ``,``,
then every ``*``, then every ``N/A``, in that order. The order matters:
``"N/*A"`` becomes empty (a missing value) while ``"N/A *"`` becomes a lone
space, which is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlake.schemas import MEASURE_TYPE

# Spaces a numeric field may carry around its digits (C-locale isspace).
_PAD = " \t\n\x0b\f\r"
# Outer white space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F (29 characters in all). Trimming a set of
# characters takes a fraction of the time of a regular expression.
_OUTER_SPACE = _PAD + "\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Optional sign, digits with an optional point and decimals, optional exponent.
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A number whose digits are all zeros: zero whatever its exponent (a decimal cast would
# overflow on a large exponent such as 0E100).
_ZERO = r"\A[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"
# Text removed from a cell after stripping, in this order.
_REMOVED = (",", "*", "N/A")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    return F.btrim(_as_col(c), F.lit(_OUTER_SPACE))


def clean_figure(c: Column | str) -> Column:
    """Cleaned cell text (never NULL for a non-NULL cell)."""
    out = strip_outer_space(c)
    for text in _REMOVED:
        out = F.replace(out, F.lit(text), F.lit(""))
    return out


def figure_value(cleaned: Column | str) -> Column:
    """Exact value of cleaned text: NULL when empty or not a number below 10^15, else rounded half up to 12 places."""
    text = F.btrim(_as_col(cleaned), F.lit(_PAD))
    return F.when(text.rlike(_ZERO), F.lit(0).cast(MEASURE_TYPE)).when(
        text.rlike(_NUMBER), text.try_cast(MEASURE_TYPE)
    )


def figure_ok(cleaned: Column | str, value: Column | str) -> Column:
    """False only when the cleaned text is non-empty and gives no value."""
    return (_as_col(cleaned) == F.lit("")) | _as_col(value).isNotNull()


def strict_figure(cleaned: Column | str, context: Column) -> Column:
    """Value of cleaned text, raising an error that names ``context`` when it is not a number."""
    value = figure_value(cleaned)
    return F.when(_as_col(cleaned) == F.lit(""), F.lit(None).cast(MEASURE_TYPE)).when(
        value.isNotNull(), value
    ).otherwise(F.raise_error(F.concat(F.lit("cell is not a number: "), context)).cast(MEASURE_TYPE))
