"""Parsing of the raw export text into typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.exprs import ColumnOrName, _col, strip

# Exact cell texts that the exports use for "no value" (the CSV readers'
# customary missing-value tokens); they become null in every text column.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Day-first 'd/M/yyyy H:mm', 'd/M/yyyy H:mm:ss' or 'd/M/yyyy' (midnight).
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
# ISO 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd HH:mm'.
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?$"


def null_tokens_to_null(c: ColumnOrName) -> Column:
    """The cell text, or null when it is one of ``NULL_TOKENS``."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def _iso_text(s: Column) -> Column:
    """Day-first text rewritten as ISO: every lone digit zero-padded, then
    day, month and year reordered."""
    padded = F.regexp_replace(s, r"(?<!\d)(\d)(?!\d)", "0$1")
    return F.regexp_replace(padded, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1")


def parse_timestamp(c: ColumnOrName) -> Column:
    """Zone-less wall time from day-first or ISO text; anything else, or an
    impossible date or time, gives null. Surrounding white space is ignored.

    The strict patterns decide which texts are accepted; Spark's own
    timestamp cast then builds the value and rejects impossible dates.
    """
    s = strip(c)
    return (F.when(s.rlike(_DAY_FIRST), _iso_text(s).try_cast("timestamp_ntz"))
            .when(s.rlike(_ISO), s.try_cast("timestamp_ntz")))


def parse_timestamps(df: DataFrame, cols) -> DataFrame:
    """Parse several timestamp text columns of ``df`` in place."""
    return df.withColumns({c: parse_timestamp(c) for c in cols})


def parse_money(c: ColumnOrName) -> Column:
    """Money text as a double: every character but digits, '.' and '-' is
    deleted, then the rest is read as a number; unreadable gives null.

    So '£1,234.50' is 1234.5, '(12.50)' is 12.5, 'PO 123' is 123 and
    '1.2.3' is null.
    """
    return F.regexp_replace(_col(c), r"[^0-9.\-]", "").try_cast("double")


def parse_quantity(c: ColumnOrName) -> Column:
    """Units a parts line stands for: the number with its fraction dropped,
    or 1 when null, unreadable or below 1."""
    n = _col(c).try_cast("double").try_cast("int")
    return F.greatest(F.coalesce(n, F.lit(1)), F.lit(1))


def quantity_defaulted(c: ColumnOrName) -> Column:
    """True when ``parse_quantity`` fell back to its default of 1."""
    n = _col(c).try_cast("double").try_cast("int")
    return F.coalesce(n < 1, F.lit(True))
