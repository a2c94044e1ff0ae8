"""String expressions: stripping, blank tests, number patterns and canonical spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: all code points for which isspace() is true.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. ASCII digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove all leading and trailing white space, Unicode white space included.

    Spark's ``trim`` only removes the ASCII space, so the full set is passed to ``btrim``.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or holds only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def has_text(c: Column | str) -> Column:
    """1 when the value has at least one non-white-space character, else 0."""
    return F.when(is_blank(c), F.lit(0)).otherwise(F.lit(1))


def parse_decimal(c: Column | str) -> Column:
    """Parse a string as a finite double after stripping; anything else is NULL."""
    s = strip(_col(c).cast("string"))
    value = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def canonical_text(c: Column | str, data_type: str) -> Column:
    """Spell a value as category text: whole doubles lose their fraction, strings stay as stored.

    ``3.0`` gives ``3`` and ``0.0`` gives ``0``, whether or not the column has NULLs, so a
    code has one spelling.
    """
    col = _col(c)
    if data_type in ("double", "float"):
        whole = (col == F.floor(col)) & (F.abs(col) < F.lit(1e15))
        return F.when(whole, col.cast("bigint").cast("string")).otherwise(col.cast("string"))
    if data_type == "string":
        return col
    return col.cast("string")
