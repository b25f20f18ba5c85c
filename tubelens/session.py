"""Session defaults and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from measured
# stage sizes (broadcasting a side only once it is known to be small) and splits
# skewed partitions, which matters because one channel owns a large share of
# all videos.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

OUTPUT_DIR_CONF = "tubelens.output.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that ``stored`` has written for the innermost ``stored_result`` under way.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def build_session(app_name: str = "tubelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the SparkContext (which reads ``spark.checkpoint.dir`` at start)
    or from the session configuration.  Jobs that cut lineage or keep streaming
    state write below it, so it must be on storage every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs store when the caller names no target.

    ``tubelens.output.dir`` if set, else a folder beside the checkpoints.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return base.rstrip("/") + "/tubelens-output"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files as soon as they end."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept as compressed columns in the shared checkpoint folder."""
    path = f"{checkpoint_root(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    made = _on_the_way.get()
    if made is not None:
        made.append(path)
    with shuffles_dropped(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``build`` with its result stored, and all that it stored on the way removed again."""
    @wraps(build)
    def run(*args, **kwargs) -> DataFrame:
        made: list[str] = []
        outer = _on_the_way.set(made)
        try:
            rows = build(*args, **kwargs)
            _on_the_way.reset(outer)
            outer = None
            result = stored(rows)
        finally:
            if outer is not None:
                _on_the_way.reset(outer)
        context = result.sparkSession.sparkContext
        for path in made:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return run
