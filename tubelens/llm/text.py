"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Everything in ASCII but digits and letters separates words; every character
# outside ASCII belongs to a word.
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def space_separated(text: Column) -> Column:
    """Number of stretches without white space (space, tab, line and page ends); 0 for null."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.size(F.array_remove(F.split(text, " "), "")).cast("long")


def text_key(text: Column) -> Column:
    """A digest that stands for a whole text; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda is otherwise evaluated again for every
    element the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def small_side(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows``, marked for broadcasting if they are counted to be at most ``most``; for narrow rows only."""
    return F.broadcast(rows) if rows.count() <= most else rows
