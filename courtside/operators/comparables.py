"""The most similar earlier seasons of each player of a season.

Every later row is compared with every earlier one, as no index keeps the nearest exact
in twelve dimensions. The later rows are one season's players, however long the history
is. Both sides are dealt into pieces of bounded size, and each task compares one piece of
the season with one piece of history and passes on only the nearest few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.model import KEY
from courtside.operators.pca import Z, standardize

SEASON_PIECE = 5_000  # later rows in a task, about
HISTORY_PIECE = 50_000  # earlier rows in a task, about
PAIR = "PLAYER_NAME string, SEASON_YEAR int, AS double, similar_name string, similar_year int, similar_AS double, distance double"


def nearest(later: pd.DataFrame, earlier: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest earlier rows of each later one, ties as in ``comparable_seasons``."""
    # Sorted by what breaks ties, so that a stable sort by distance does the rest.
    earlier = earlier.sort_values(["SEASON_YEAR", "PLAYER_NAME"], ascending=[False, True])
    points, found = earlier[Z].to_numpy(), []
    for row in later[Z].to_numpy():
        distance = np.sqrt(((points - row) ** 2).sum(axis=1)).round(6)
        bound = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
        near = np.flatnonzero(distance <= bound)
        near = near[np.argsort(distance[near], kind="stable")][:k]
        found.append((near, distance[near]))
    sizes = [len(near) for near, _ in found]
    at = np.concatenate([near for near, _ in found]) if found else np.empty(0, int)
    left = later.loc[later.index.repeat(sizes), [*KEY, "AS"]].reset_index(drop=True)
    right = earlier.iloc[at][[*KEY, "AS"]].reset_index(drop=True).set_axis(["similar_name", "similar_year", "similar_AS"], axis=1)
    return left.join(right).assign(distance=np.concatenate([d for _, d in found]) if found else np.empty(0))


def comparable_seasons(rows: DataFrame, year: int, k: int = 5) -> DataFrame:
    """For each row of ``year``, its ``k`` nearest rows of earlier years (all, if there are
    fewer), the nearest with rank 1, and whether those players were selected.

    ``rows`` are the model features, stored, as they are read several times. The distance
    is taken between z-scores within each row's own season, so that eras compare, and
    rounded to 6 decimals. Ties go to the later year, then to the name that comes first.
    """
    z_rows = standardize(rows, keep=("AS",)).where(F.col("SEASON_YEAR") <= year)
    is_later = F.col("SEASON_YEAR") == year
    n_later, n_earlier = rows.select(F.count_if(is_later), F.count_if(F.col("SEASON_YEAR") < year)).first()
    parts, blocks = max(1, -(-n_later // SEASON_PIECE)), max(1, -(-n_earlier // HISTORY_PIECE))

    def dealt(side: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        """``side`` in ``n`` pieces, each copied to every piece of the other side."""
        return (side.withColumn(own, F.pmod(F.xxhash64(*KEY), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>"))))

    later = dealt(z_rows.where(is_later), "part", parts, "block", blocks)
    earlier = dealt(z_rows.where(~is_later), "block", blocks, "part", parts)

    def compare(piece: pd.DataFrame) -> pd.DataFrame:
        own = piece["SEASON_YEAR"] == year
        return nearest(piece[own].reset_index(drop=True), piece[~own], k)

    pairs = later.unionByName(earlier).groupBy("part", "block").applyInPandas(compare, PAIR)
    order = Window.partitionBy("PLAYER_NAME").orderBy("distance", F.desc("similar_year"), "similar_name")
    return (pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("PLAYER_NAME", "rank", "AS", "similar_name", "similar_year", "similar_AS", "distance"))
