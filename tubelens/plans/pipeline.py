"""The end-to-end run: validate the landing, stage the tables, write the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens import schemas
from tubelens.operators.metrics import newest_month_first, report_from_pairs
from tubelens.operators.playlists import playlist_page_gaps
from tubelens.operators.quality import unlanded_channels
from tubelens.operators.videos import PROCESSED
from tubelens.plans.extract import listed_answers, stage_tables
from tubelens.sinks.tables import materialize, read_table, replace_table
from tubelens.sources.landing import Landing


def landing_gaps(landing: Landing, listed: DataFrame) -> DataFrame:
    """Every reason the landing is incomplete, as ``kind, id`` rows, from it and its ``listed_answers``."""
    status = listed.where("has_status is null").select(F.lit("status").alias("kind"), F.col("video_id").alias("id"))
    detail = listed.where((F.col("upload_status") == PROCESSED) & F.col("has_detail").isNull()).select(
        F.lit("detail").alias("kind"), F.col("video_id").alias("id"))
    pages = playlist_page_gaps(landing).select(
        F.concat(F.lit("page_"), F.col("problem")).alias("kind"), F.col("playlist_id").alias("id"))
    return unlanded_channels(landing).union(status).union(detail).union(pages)


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.MONTHLY_METRICS)


def write_report(report: DataFrame, target: str, table: str,
                 jdbc_options: dict | None = None) -> DataFrame:
    """Replace ``table`` at ``target`` with the report and return it as stored."""
    replace_table(report, target, table, jdbc_options)
    return read_table(report.sparkSession, target, table, schemas.MONTHLY_METRICS, jdbc_options)


def run(spark: SparkSession, landing: Landing, target: str, report_table: str = "monthly_metrics",
        jdbc_options: dict | None = None) -> DataFrame:
    """Validate, stage and report; write nothing when the landing is incomplete.

    Order of work: completeness check, then the three staged tables are
    materialised (failing on malformed counts before any write) and replaced,
    then the report is computed from the same materialised rows and replaced.
    Returns the report as read back, newest month first, or no rows when
    nothing was written.  Rerunning on the same landing leaves the same
    four tables.
    """
    listed = materialize(listed_answers(landing))
    if not landing_gaps(landing, listed).isEmpty():
        return empty_report(spark)
    staged = stage_tables(landing, target, jdbc_options, listed)
    if staged is None:
        return empty_report(spark)
    report = report_from_pairs(staged["names"], staged["pairs"].where(F.col("item_count") > 0))
    return newest_month_first(write_report(report, target, report_table, jdbc_options))
