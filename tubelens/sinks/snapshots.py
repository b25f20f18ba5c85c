"""Stored tables that change all together, by one small file written last.

A store is a folder with the rows below ``data``, each write in a folder of its
own, and numbered manifests below ``published``.  A manifest names the folders
that make up every table.  Readers take the latest one, so a run that stops
anywhere before it publishes leaves all tables as they were, readable together.
Nothing is overwritten or removed; folders that no recent manifest names can be
cleared away from outside.  One writer at a time.

Keyed tables grow by appended batches and are merged when they are read: only
rows whose key occurs in a batch are brought together and compared.  After
``MOST_BATCHES`` batches the merged rows become the new first folder.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tubelens.functions.current import latest_per_key

MOST_BATCHES = 8


class Store:
    """The tables below ``root``; each is a list of folders, the oldest first."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        manifest = self._read_latest()
        self.number: int = manifest["number"]
        self.tables: dict[str, list[str]] = manifest["tables"]
        self.notes: dict = manifest["notes"]
        self._schemas: dict[str, StructType] = {}

    def _hadoop(self, path: str):
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def _read_latest(self) -> dict:
        files, folder = self._hadoop(f"{self.root}/published")
        found = files.listStatus(folder) if files.exists(folder) else []
        numbers = [int(f.getPath().getName()) for f in found if f.getPath().getName().isdigit()]
        if not numbers:
            return {"number": 0, "tables": {}, "notes": {}}
        files, path = self._hadoop(f"{self.root}/published/{max(numbers)}")
        stream = files.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, rows: DataFrame) -> str:
        """Store ``rows`` in a new folder that no table holds yet, and return its name."""
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/data/{folder}")
        self._schemas[folder] = rows.schema
        return folder

    def write_steps(self, rows: DataFrame, count: int) -> tuple[DataFrame, list[str]]:
        """Store ``rows`` in a folder for each ``step`` from 1 to ``count``; return them as stored and the folders' names."""
        folder, plain = uuid.uuid4().hex, rows.drop("step")
        rows.write.partitionBy("step").parquet(f"{self.root}/data/{folder}")
        names = [f"{folder}/step={step}" for step in range(1, count + 1)]
        missing = [name for name in names if not self._exists(f"{self.root}/data/{name}")]
        if missing:
            empty = self.write(plain.limit(0))
            names = [empty if name in missing else name for name in names]
        self._schemas |= dict.fromkeys(names, plain.schema)
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/data/{folder}"), names

    def _exists(self, path: str) -> bool:
        files, where = self._hadoop(path)
        return files.exists(where)

    def folders(self, *names: str) -> DataFrame:
        """The rows of some folders of one table."""
        known = self._schemas.get(names[-1])
        reader = self.spark.read if known is None else self.spark.read.schema(known)
        return reader.parquet(*[f"{self.root}/data/{name}" for name in names])

    def publish(self, tables: dict[str, list[str]], **notes) -> None:
        """Make ``tables`` and ``notes`` the current ones; tables not named stay as they are."""
        manifest = {"number": self.number + 1, "tables": self.tables | tables, "notes": self.notes | notes}
        files, draft = self._hadoop(f"{self.root}/published/draft-{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        _, final = self._hadoop(f"{self.root}/published/{manifest['number']}")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another writer has published to {self.root}")
        self.number, self.tables, self.notes = manifest["number"], manifest["tables"], manifest["notes"]

    def table(self, name: str) -> DataFrame:
        """All rows of a table that is not keyed."""
        return self.folders(*self.tables[name])

    def merged(self, folders: list[str], keys: list[str], order: str) -> DataFrame:
        """One row per key, the one with the largest ``order``; null keys are equal."""
        first = self.folders(folders[0])
        if len(folders) == 1:
            return first
        batches = self.folders(*folders[1:])
        touched = batches.select([F.col(key).alias(f"_{key}") for key in keys]).distinct()
        same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
        again = first.join(touched, same, "left_semi").unionByName(batches)
        return first.join(touched, same, "left_anti").unionByName(latest_per_key(again, keys, order))

    def settled(self, folders: list[str], keys: list[str], order: str) -> list[str]:
        """``folders``, or one new folder with their merged rows once there are many batches."""
        if len(folders) <= MOST_BATCHES + 1:
            return folders
        return [self.write(self.merged(folders, keys, order))]
