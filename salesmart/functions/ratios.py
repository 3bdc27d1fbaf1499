"""Exact percentages of two money sums, rounded half up to 2 places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` rounded half up to 2 places; null when the
    denominator is 0 or null.

    Both inputs are decimals with 2 places. The quotient is formed in whole
    cents with an exact remainder, because Spark's decimal division keeps only 6
    places and rounding twice could move a value across a half-cent boundary.
    """
    n = (numerator * 100).cast(_WHOLE)
    d = (denominator * 100).cast(_WHOLE)
    top = (F.abs(n) * 20000 + F.abs(d)).cast(_WHOLE)
    bottom = (F.abs(d) * 2).cast(_WHOLE)
    hundredths = ((top - top % bottom) / bottom).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed / 100).cast("decimal(38,2)"))
