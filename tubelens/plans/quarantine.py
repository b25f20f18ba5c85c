"""Setting aside answer lines that cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tubelens.operators.quality import quarantine_reasons
from tubelens.sinks.tables import materialize
from tubelens.sources.landing import TABLES, Landing

SOURCES = {"channel": "channel_responses", "status": "status_responses", "video": "video_responses"}


def quarantine(landing: Landing, folder: str) -> DataFrame:
    """Write bad lines with reasons to ``<folder>/quarantine`` and the rest as a clean landing.

    The clean landing (``<folder>/clean/<table>.parquet``) keeps every line
    that has no reason, so it can be read back with ``read_landing``.
    Returns the quarantine table as stored: source, request_id, fetched_at, reason.
    """
    spark = landing.channel_requests.sparkSession
    reasons = materialize(quarantine_reasons(landing))
    reasons.write.mode("overwrite").parquet(f"{folder}/quarantine")
    for name in TABLES:
        df = landing.table(name)
        source = next((s for s, t in SOURCES.items() if t == name), None)
        if source is not None:
            bad = reasons.where(reasons.source == source).select("request_id", "fetched_at")
            df = df.join(bad, ["request_id", "fetched_at"], "left_anti")
        df.write.mode("overwrite").parquet(f"{folder}/clean/{name}.parquet")
    return spark.read.parquet(f"{folder}/quarantine")
