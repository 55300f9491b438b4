"""Display texts for report figures.

Decimals round the exact binary value of the double, a true half going to the
larger number (see :mod:`adlens.functions.rounding`).  A NULL figure gives a
NULL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.rounding import fixed_text, round_half_up


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billions(x) -> Column:
    """``$7.39B``: the value divided by 1e9 with exactly two decimals."""
    return F.concat(F.lit("$"), fixed_text(_c(x) / F.lit(1e9), 2), F.lit("B"))


def millions(x) -> Column:
    """``$627M`` or ``$-165M``: the value divided by 1e6, whole, halves upwards."""
    return F.concat(F.lit("$"), round_half_up(_c(x) / F.lit(1e6)).cast("string"), F.lit("M"))


def percent(x, digits: int = 1) -> Column:
    """``73.1%``: an already-scaled percentage with ``digits`` decimals."""
    return F.concat(fixed_text(_c(x), digits), F.lit("%"))


def decimals(x, digits: int = 3) -> Column:
    """The value with exactly ``digits`` decimals."""
    return fixed_text(_c(x), digits)


def grouped_count(x) -> Column:
    """``254,960``: an integer with comma thousands separators."""
    return F.format_number(_c(x).cast("bigint"), 0)
