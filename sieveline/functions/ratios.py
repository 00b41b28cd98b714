"""Division helpers that stay NULL-correct and ANSI-safe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Business ratio as double: NULL when the denominator is zero, negative or NULL.

    ``try_divide`` is not equivalent because it divides by negative numbers;
    a measure with a negative denominator is meaningless here, so it stays unknown.
    """
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def zero_safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Quality rate as double: 0.0 on an empty (zero or NULL) denominator."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))
