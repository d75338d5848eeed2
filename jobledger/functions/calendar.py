"""The pay calendar.

Pay weeks run Tuesday to Monday. A pay month is made of whole pay weeks and
ends on the last Monday that falls at least two days before the calendar
month end; later days belong to the next pay month. Equivalently: the pay
month of a date is the calendar month of the Wednesday that follows the
Monday closing the date's pay week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobledger.functions.exprs import ColumnOrName, _col


def week_end(d: ColumnOrName) -> Column:
    """The Monday that closes the Tuesday-to-Monday week containing ``d``."""
    return F.next_day(F.date_sub(_col(d), 1), "Mon")


def pay_month(d: ColumnOrName) -> Column:
    """``yyyy-MM`` label of the pay month containing date ``d``; null stays null."""
    return F.date_format(F.date_add(week_end(d), 2), "yyyy-MM")
