"""Picking the current answer of each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` value.

    Null keys are one group (null page tokens equal each other).  Lines that
    tie on ``order`` are verbatim copies in a landing, so whichever is kept is
    the same line.  Spark plans this as a hash exchange on ``keys`` with a
    partial per-partition group limit before it, so repeated lines and older
    retries are mostly dropped before they are shuffled.  Project the fields
    you need before calling: the scan then reads only those nested leaves.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("current_rank", F.row_number().over(w))
            .where(F.col("current_rank") == 1)
            .drop("current_rank"))
