"""Keyed upserts: appended batches, merged when read, newest answer winning.

An upsert stores its new rows beside the old ones and reads and rewrites none of
them, however many keys it touches (see ``snapshots`` for the layout and for
when batches are put together).  Readers get the row with the largest order
column per key.  Replaying a batch after a failure adds the same rows again and
changes nothing, and a late line carrying an older answer never replaces a newer
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens.functions.current import latest_per_key
from tubelens.sinks.snapshots import Store

ROWS = "rows"


def read_standing(spark: SparkSession, path: str) -> DataFrame | None:
    """The standing table at ``path``, one row per key, or None where nothing was stored."""
    store = Store(spark, path)
    if ROWS not in store.tables:
        return None
    return store.merged(store.tables[ROWS], store.notes["key"], store.notes["order"])


def upsert_latest(updates: DataFrame, path: str, key: str | list[str], order: str = "fetched_at") -> None:
    """Merge ``updates`` into the table at ``path``: one row per key, largest ``order``.

    ``key`` is a column name or a list of them (null key values group together).
    An empty batch creates no table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    store = Store(updates.sparkSession, path)
    batch = store.write(latest_per_key(updates, keys, order))
    if store.folders(batch).isEmpty():
        return
    folders = store.settled([*store.tables.get(ROWS, []), batch], keys, order)
    store.publish({ROWS: folders}, key=keys, order=order)
