"""Keeping only named sections of API resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def select_parts(answers: DataFrame, parts: str) -> DataFrame:
    """Keep ``id`` and the comma-separated sections ``parts`` of every item.

    Works on any answer table whose ``response.items`` is an array of
    resources (channels, videos, statuses).  Unknown section names raise.
    Columns: request_id, fetched_at, items (the narrowed resources).
    """
    wanted = [p.strip() for p in parts.split(",") if p.strip()]
    item_type = answers.schema["response"].dataType["items"].dataType
    assert isinstance(item_type, ArrayType) and isinstance(item_type.elementType, StructType)
    available = item_type.elementType.fieldNames()
    unknown = [p for p in wanted if p not in available]
    if unknown:
        raise ValueError(f"unknown resource parts {unknown}; available: {available}")
    keep = ["id"] + [p for p in wanted if p != "id"]
    narrowed = ArrayType(StructType([item_type.elementType[p] for p in keep]))
    # Each section is its own array of the answer, so the scan reads no other section.
    items = F.arrays_zip(*[F.col(f"response.items.{p}") for p in keep]).cast(narrowed)
    return answers.select("request_id", "fetched_at", items.alias("items"))
