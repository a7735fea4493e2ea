"""Dates: day-first parsing, day-first text and calendar months."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightbook.functions.common import as_col

_DMY = re.compile(r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})$")


def parse_dmy_text(text: str) -> dt.date:
    """Parse one day-first date ('01/02/2025', '1-2-2025', '01/02-2025').

    Raises ValueError on anything else, including impossible dates.  Used for
    job parameters; ``parse_dmy`` is the column form.
    """
    if isinstance(text, dt.date):
        return text
    m = _DMY.match(text.strip()) if isinstance(text, str) else None
    if not m:
        raise ValueError(f"not a day-first date (DD/MM/YYYY or DD-MM-YYYY): {text!r}")
    day, month, year = (int(g) for g in m.groups())
    return dt.date(year, month, day)


def validate_period(start, end) -> tuple[dt.date, dt.date]:
    """Parse both bounds; a start after the end is allowed and selects nothing."""
    return parse_dmy_text(start), parse_dmy_text(end)


def parse_dmy(col) -> Column:
    """Column form of ``parse_dmy_text``: NULL for text that is not a day-first date."""
    c = F.translate(as_col(col), "/", "-")
    ok = c.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$")
    return F.when(ok, F.try_to_date(c, "d-M-yyyy"))


def as_date(col) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return as_col(col).cast("date")


def format_dmy(col) -> Column:
    """'dd-MM-yyyy' text of a timestamp or date; NULL stays NULL."""
    return F.date_format(as_col(col), "dd-MM-yyyy")


def month_start(col) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(as_col(col).cast("date"), "month")


def in_period(col, start: dt.date, end: dt.date) -> Column:
    """Date of ``col`` within [start, end], both ends inclusive, time of day ignored.

    Written as a half-open timestamp range so the bound reaches the Parquet
    reader as a pushed filter on the raw column.
    """
    c = as_col(col)
    # Bounds are written as wall-clock text, so no session or Python time zone shifts them.
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (c >= lo) & (c < hi)
