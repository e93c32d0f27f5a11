"""Window helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key group in ``order``; NULL keys form one group.

    Written as ``row_number() = 1`` so that Catalyst plans a partial
    WindowGroupLimit before the shuffle: every map task forwards at most one
    row per key, so a hot key (or the NULL key) cannot overload one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where(F.col("_first_rank") == 1).drop(
        "_first_rank"
    )
