"""Strict parsing of calendar dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(col: Column | str) -> Column:
    """The date of a 'YYYY-MM-DD' text, or null when the text is null, written
    another way or not a real calendar day (such as 2021-02-30)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(col: Column | str) -> Column:
    """True when the text is a real date written 'YYYY-MM-DD'; false otherwise,
    null input included."""
    return F.coalesce(iso_date(col).isNotNull(), F.lit(False))
