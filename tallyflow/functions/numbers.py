"""Lenient number reading for text fields.

Record fields are text. A value that does not read as a number becomes NULL
instead of failing the job, whatever the session's ANSI setting, so one bad
record never stops a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(text: Column | str) -> Column:
    """Text read as a double: outer white space ignored, sign, fraction,
    exponent, NaN and Infinity accepted; anything else is NULL. So are the
    forms of program text that a cast would take: ``10d``, ``10f``, ``0x1p3``."""
    t = _col(text)
    return F.when(~t.rlike(r"[0-9.][dDfF]\s*$|0[xX]"), t.try_cast("double"))


# A whole number as the classic lenient integer cast reads it: optional
# white space, an optional sign, digits, and an optional fraction that is
# dropped (".5" reads as 0). Exponents are not whole-number syntax.
_WHOLE = r"^\s*([+-]?)([0-9]*)(?:\.([0-9]*))?\s*$"


def whole_number(text: Column | str, type_: str = "int") -> Column:
    """Text read as a whole number, truncating any fraction.

    ``" 20"`` reads as 20, ``"10.0"`` and ``"10.9"`` as 10, ``"-0.5"`` as 0;
    ``"1e1"``, ``""``, ``"."`` and values outside ``type_`` are NULL.
    """
    t = _col(text)
    sign = F.regexp_extract(t, _WHOLE, 1)
    whole = F.regexp_extract(t, _WHOLE, 2)
    frac = F.regexp_extract(t, _WHOLE, 3)
    has_digits = (F.length(whole) > 0) | (F.length(frac) > 0)
    matched = t.rlike(_WHOLE) & has_digits
    digits = F.when(F.length(whole) > 0, whole).otherwise(F.lit("0"))
    return F.when(matched, F.concat(sign, digits).try_cast(type_))


def to_major_units(text: Column | str, per_unit: int = 100) -> Column:
    """Amount in minor units (cents) as text, divided by ``per_unit``, keeping
    the fraction; empty or unreadable text is NULL."""
    return to_double(text) / F.lit(float(per_unit))
