"""Column expressions for numeric cleaning, parsing and fixed-decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent.  Anything else (junk, clock text such as 1:23.4, NaN)
# is not a number.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


WHITE_SPACE = " \t\n\r\f\v"


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and line breaks included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Text to int when it is a plain decimal number with no fraction, else null."""
    d = parse_number(c)
    return F.when((d == F.floor(d)) & (F.abs(d) <= 2147483647), d.cast("int"))


def fixed(c: Column | str, digits: int) -> Column:
    """Fixed-decimal text, halves rounded to even on the exact binary value.

    ``0.125`` gives ``0.12`` and ``2.675`` (stored as 2.67499...) gives ``2.67``,
    as ``'%.2f'`` formatting does; a null value gives ``nan``.
    """
    c = F.col(c) if isinstance(c, str) else c
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.coalesce(F.call_function("format_number", c, F.lit(pattern)), F.lit("nan"))
