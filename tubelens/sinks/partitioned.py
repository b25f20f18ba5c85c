"""Writing the video table partitioned by publication month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.sinks.tables import materialize


def write_by_month(videos: DataFrame, path: str, files_per_month: int = 8) -> DataFrame:
    """Replace ``path`` with ``videos`` partitioned by year and month of ``published_at``.

    Rows with a null date go to one null partition.  Each month is spread over
    at most ``files_per_month`` tasks, so a busy month is not one task's work
    and a quiet one does not leave a file per task.  Returns one row per
    partition read back from the folder: year, month, videos.
    """
    dated = videos.withColumn("year", F.year("published_at")).withColumn("month", F.month("published_at"))
    part = F.pmod(F.xxhash64("id"), F.lit(files_per_month))
    (materialize(dated).repartition("year", "month", part)
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))
    stored = videos.sparkSession.read.schema(dated.schema).parquet(path)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("videos"))
