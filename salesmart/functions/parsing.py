"""Column expressions that type the text fields of a source line.

All of them are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation. A field that does not parse becomes null instead
of failing the job; the quality report then counts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import DISCOUNT, PRICE

# A plain decimal number: optional sign, digits, then optionally a point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An ISO calendar date, written yyyy-MM-dd with zero padding.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """The date written ``yyyy-MM-dd`` (surrounding spaces ignored), else null.

    Impossible dates such as 2025-02-30 or 2025-13-01 are null as well.
    """
    text = F.trim(_as_column(c))
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def plain_number_text(c: Column | str) -> Column:
    """The trimmed text when it is a plain decimal number, else null."""
    text = F.trim(_as_column(c))
    return F.when(text.rlike(PLAIN_NUMBER), text)


def parse_whole_quantity(c: Column | str) -> Column:
    """The integer part of a plain number, truncated toward zero; null on overflow."""
    text = plain_number_text(c)
    return F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("int")


def parse_price(c: Column | str) -> Column:
    """A plain number rounded half up to 4 places, as decimal(16,4)."""
    return plain_number_text(c).try_cast(PRICE)


def parse_discount(c: Column | str) -> Column:
    """A plain number rounded half up to 6 places, as decimal(9,6)."""
    return plain_number_text(c).try_cast(DISCOUNT)
