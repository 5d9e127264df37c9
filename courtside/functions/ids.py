"""Game id repair.

Game ids are ten-character codes, but the feeds often deliver them as the text
of an integer with the leading zeros lost. Padding restores them; longer ids
are never cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_ID_WIDTH = 10


def pad_game_id(col: Column | str, width: int = GAME_ID_WIDTH) -> Column:
    """Left-pad with '0' to ``width`` characters when shorter; never truncate."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
