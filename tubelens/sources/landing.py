"""A landing: the five tables one fetch run leaves behind.

``channel_requests`` lists the channel ids a run must cover; the four answer
tables hold one line per API request with its raw nested answer, the time it
was fetched and the time it landed in storage.  Lines may be stored twice,
retried (answered again later with newer values) or land late, so every
consumer works with the *current* answer of a request: the line with the
latest ``fetched_at``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens import schemas

ANSWER_TABLES = ("channel_responses", "playlist_pages", "status_responses", "video_responses")
TABLES = ("channel_requests",) + ANSWER_TABLES


@dataclass(frozen=True)
class Landing:
    """The five landed tables as DataFrames (lazy; nothing is read yet)."""

    channel_requests: DataFrame
    channel_responses: DataFrame
    playlist_pages: DataFrame
    status_responses: DataFrame
    video_responses: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def map_answers(self, fn) -> "Landing":
        """Apply ``fn`` to each of the four answer tables."""
        return replace(self, **{name: fn(self.table(name)) for name in ANSWER_TABLES})

    def landed_until(self, cutoff) -> "Landing":
        """Lines whose ``landed_at`` is at or before ``cutoff``."""
        return self.map_answers(lambda df: df.where(F.col("landed_at") <= _ts(cutoff)))

    def landed_after(self, cutoff) -> "Landing":
        """Lines whose ``landed_at`` is after ``cutoff``."""
        return self.map_answers(lambda df: df.where(F.col("landed_at") > _ts(cutoff)))


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def read_landing(spark: SparkSession, folder: str, fmt: str = "parquet") -> Landing:
    """Read ``<folder>/<table>.<fmt>`` for the five tables.

    ``fmt`` is ``parquet`` or ``json`` (JSON Lines).  Schemas are declared, not
    inferred, so only the nested fields a plan uses are read from Parquet, and
    JSON lines that do not fit the schema fail the read instead of turning into
    nulls.
    """
    folder = folder.rstrip("/")
    frames = {}
    for name in TABLES:
        reader = spark.read.schema(schemas.LANDED[name])
        path = f"{folder}/{name}.{'json' if fmt == 'json' else 'parquet'}"
        if fmt == "json":
            frames[name] = reader.option("mode", "FAILFAST").json(path)
        elif fmt == "parquet":
            frames[name] = reader.parquet(path)
        else:
            raise ValueError(f"unknown landing format {fmt!r}")
    return Landing(**frames)


def union_landings(landings: list[Landing]) -> Landing:
    """Append several landing batches into one landing, repeats kept.

    Because consumers always pick the latest ``fetched_at`` per request, the
    union behaves as one landing however the lines were split into batches.
    """
    if not landings:
        raise ValueError("no landing batches given")
    merged = {
        name: reduce(DataFrame.unionByName, [lnd.table(name) for lnd in landings])
        for name in TABLES
    }
    return Landing(**merged)
