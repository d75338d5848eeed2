"""Small column helpers used throughout the jobs and parts reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: ColumnOrName) -> Column:
    """Round to 2 decimals, halves to even, as ``rint(x * 100) / 100``.

    Adding 0.0 turns a negative zero into 0, so -0.001 is written 0.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def nz(c: ColumnOrName, zero: float | int = 0.0) -> Column:
    """Null as zero."""
    return F.coalesce(_col(c), F.lit(zero))


# White space trimmed from text: ASCII space and controls \t \n \v \f \r,
# the separators \x1c-\x1f, next line, no-break space, the Unicode spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space, Ogham space mark and ideographic space.
WHITESPACE = (" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def strip(c: ColumnOrName) -> Column:
    """Trim leading and trailing white space of any kind (tabs and
    no-break spaces included, which ``trim`` leaves)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def norm(c: ColumnOrName) -> Column:
    """Trimmed and upper-cased, for comparing codes such as job types."""
    return F.upper(strip(c))


def secs(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (null if either is null)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, or null when nothing is left."""
    s = strip(c)
    return F.when(F.length(s) > 0, s)
