"""Top-k rows per group.

``row_number() <= k`` over a window is planned with a partial WindowGroupLimit
before the shuffle, so each map task sends at most k rows per group: a hot group
costs k rows per task, not its full size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1.. in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
