"""Replacing whole tables at a target: a Parquet folder or a JDBC database.

A target is either a folder or a JDBC URL (each table is a database table).
A table replaced alone in a folder is the Parquet folder ``<target>/<table>``;
tables replaced together are published as one (see ``snapshots``), and
``read_table`` finds either.  Replacing drops and recreates the table with the
frame's declared column types and no index column.  Rows are always materialised (checkpointed to the
shared checkpoint folder) *before* the old table is dropped, so a failing
computation leaves the old table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tubelens.sinks.snapshots import Store


def is_jdbc(target: str) -> bool:
    return target.startswith("jdbc:")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the checkpoint folder (lineage cut).

    Reliable checkpoints survive the loss of executors, unlike cached blocks.
    """
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, target: str, name: str, jdbc_options: dict | None = None) -> None:
    """Drop and recreate ``name`` at ``target`` with the rows of ``df``."""
    if is_jdbc(target):
        (df.write.format("jdbc").option("url", target).option("dbtable", name)
         .option("truncate", "false").options(**(jdbc_options or {}))
         .mode("overwrite").save())
    else:
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")


def replace_table(df: DataFrame, target: str, name: str, jdbc_options: dict | None = None) -> None:
    """Materialise, then replace: the old table survives a failing plan."""
    write_table(materialize(df), target, name, jdbc_options)


def replace_tables(tables: dict[str, DataFrame], target: str, jdbc_options: dict | None = None) -> None:
    """Replace several tables, given as materialised rows, in their order.

    In a folder readers see all new tables from one moment on; a run that fails
    before leaves all the old ones.  A database gets one table after the other.
    """
    if is_jdbc(target):
        for name, rows in tables.items():
            write_table(rows, target, name, jdbc_options)
        return
    store = Store(next(iter(tables.values())).sparkSession, target)
    store.publish({name: [store.write(rows)] for name, rows in tables.items()})


def read_table(spark: SparkSession, target: str, name: str, schema: str | None = None,
               jdbc_options: dict | None = None) -> DataFrame:
    """Read a stored table back, cast to ``schema`` (a DDL string) when given."""
    if is_jdbc(target):
        df = (spark.read.format("jdbc").option("url", target).option("dbtable", name)
              .option("pushDownPredicate", "false").options(**(jdbc_options or {})).load())
    else:
        store = Store(spark, target)
        df = store.table(name) if name in store.tables else spark.read.parquet(f"{target.rstrip('/')}/{name}")
    if schema is None:
        return df
    declared = StructType.fromDDL(schema)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in declared.fields])


def row_counts(spark: SparkSession, target: str, names: list[str]) -> DataFrame:
    """``table, row_count`` of stored tables, counted by reading them back."""
    frames = [read_table(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table"), "row_count") for name in names]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
