"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paneflow.functions.text import strip_ws

# Day-month-year with a one- or two-digit day and month and a four-digit year.
DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
DMY_FORMAT = "d-M-yyyy"
#: Milliseconds of the years 1 to 9999, the times that every reader of a timestamp accepts.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def is_time(ms: Column | str) -> Column:
    """Whether a number of milliseconds since 1970 is a timestamp; null for a null."""
    return (F.col(ms) if isinstance(ms, str) else ms).between(FIRST_MS, LAST_MS)


def parse_dmy(c: Column | str) -> Column:
    """Parse trimmed day-month-year text (``7-03-2026`` or ``07-03-2026``) to
    a date.  Text of any other shape, and impossible dates such as
    ``30-02-2026``, give null instead of failing the job."""
    t = strip_ws(c)
    return F.when(t.rlike(DMY_SHAPE), F.try_to_date(t, DMY_FORMAT))


def parse_iso_or_dmy_slash(c: Column | str) -> Column:
    """Parse ``yyyy-mm-dd`` or ``dd/mm/yyyy`` text to a date, else null."""
    t = strip_ws(c)
    return F.coalesce(
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy")),
    )
