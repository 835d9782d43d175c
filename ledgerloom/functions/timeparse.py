"""Strict parsing of sale times written as ``yyyy-MM-dd HH:mm:ss`` without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly four, two, two digits of date, a single space, and two-digit time fields.
SALE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_sale_time(text: Column) -> Column:
    """The wall-clock time named by ``text`` as ``timestamp_ntz``, else null.

    Null when the text is not exactly of the form ``yyyy-MM-dd HH:mm:ss`` or names no
    real calendar time (February 30th, hour 24, year 0000).  Building the value from
    its fields keeps it independent of the session time zone.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    built = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(text.rlike(SALE_TIME_PATTERN) & (part(1, 4) >= 1), built)

