"""Season labels and event years.

A season is labelled by its start year and the last two digits of the next year
('1999-00'); its mid-season event falls in the second calendar year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_label(start_year: Column | str) -> Column:
    """1999 -> '1999-00'."""
    y = F.col(start_year) if isinstance(start_year, str) else start_year
    return F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100)))


def event_year(season: Column | str) -> Column:
    """'1999-00' -> 2000: the first four characters as a number, plus one."""
    s = F.col(season) if isinstance(season, str) else season
    return (F.substring(s, 1, 4).cast("int") + 1).cast("int")
