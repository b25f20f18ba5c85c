"""Streaming reads of landed answer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens import schemas


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def answer_stream(spark: SparkSession, folder: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one answer table of the landing in ``folder`` as its files land.

    A table stored as a folder (``<table>.parquet/part-*``) is streamed file by
    file; a table stored as one file is picked out of the landing folder by
    name.  The schema is declared, so nothing is inferred and new files with
    extra fields cannot change it.  ``max_files_per_trigger`` bounds the size
    of each micro-batch.
    """
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(schemas.LANDED[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{folder}/{table}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
