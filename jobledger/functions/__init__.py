"""Column expressions shared by the operators: rounding, null handling,
text normalisation, timestamp and money parsing, and the pay calendar."""

from jobledger.functions.calendar import pay_month, week_end
from jobledger.functions.exprs import norm, nz, r2, secs, strip
from jobledger.functions.parsing import (
    NULL_TOKENS,
    null_tokens_to_null,
    parse_money,
    parse_quantity,
    parse_timestamp,
)

__all__ = [
    "NULL_TOKENS",
    "norm",
    "null_tokens_to_null",
    "nz",
    "parse_money",
    "parse_quantity",
    "parse_timestamp",
    "pay_month",
    "r2",
    "secs",
    "strip",
    "week_end",
]
