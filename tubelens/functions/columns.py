"""Column expressions over landed answers.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEMS = "response.items"

# A count must be one or more ASCII digits (anchored on the whole text).
COUNT_PATTERN = r"\A[0-9]+\z"
# The date written at the start of an RFC 3339 timestamp.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def first_item() -> Column:
    """The first element of ``response.items``; null when absent or empty."""
    return F.get(F.col(ITEMS), 0)


def item_count(leaf: str = "id") -> Column:
    """Number of items in the answer, null when ``items`` is absent.

    Counted through one leaf of the item struct (``items.<leaf>`` has one entry
    per item) so a Parquet scan reads that leaf only, not whole items.
    """
    leaf_array = F.col(f"{ITEMS}.{leaf}")
    return F.when(leaf_array.isNotNull(), F.size(leaf_array))


def field(item: Column, path: str) -> Column:
    """A nested field of an item by dotted path; null if any parent is null."""
    out = item
    for part in path.split("."):
        out = out.getField(part)
    return out


def is_count_text(text: Column) -> Column:
    """True when ``text`` is ASCII digits that fit a signed 64-bit integer."""
    return text.rlike(COUNT_PATTERN) & text.try_cast("bigint").isNotNull()


def count_value(text: Column, label: str = "count") -> Column:
    """Read count text as bigint; malformed text fails the job.

    Null stays null.  Anything other than ASCII digits fitting 64 bits raises,
    so a bad count can never be written silently.
    """
    return (
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(is_count_text(text), text.try_cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {label} text: "), text)))
    )


def published_date(text: Column) -> Column:
    """The calendar date written in the first ten characters of a timestamp.

    No time-zone conversion is applied: ``2023-01-31T23:59:59Z`` is 2023-01-31
    in every session time zone.  Fractions and offsets after the date are
    ignored.  Null when the text is null or its first ten characters are not a
    valid ``YYYY-MM-DD`` date.
    """
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def _digits_before(text: Column, letter: str) -> Column:
    digits = F.regexp_extract(text, f"([0-9]+){letter}", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def duration_seconds(text: Column) -> Column:
    """Seconds of a duration text by the staging rule.

    For each of capital H, M and S: the first run of ASCII digits directly
    before that letter, weighted 3600, 60 and 1; a missing part counts 0.  This
    deliberately keeps the original job's reading: day and week parts are
    ignored (``P1DT2H3M4S`` gives 7384, undercounting by a day), a month part
    reads as minutes (``P2M`` gives 120) and ``PT1.5S`` gives 5.  Null text
    gives null.
    """
    total = (_digits_before(text, "H") * 3600
             + _digits_before(text, "M") * 60
             + _digits_before(text, "S"))
    return F.when(text.isNotNull(), total)


def full_duration_seconds(text: Column) -> Column:
    """Seconds of an ISO 8601 duration including its day part.

    days*86400 + hours*3600 + minutes*60 + whole seconds, where days come from
    the date part (before ``T``) and hours, minutes and seconds from the time
    part.
    """
    date_part = F.regexp_extract(text, r"^P([^T]*)", 1)
    time_part = F.regexp_extract(text, r"T(.*)$", 1)

    def grab(part: Column, pattern: str) -> Column:
        digits = F.regexp_extract(part, pattern, 1)
        return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))

    total = (grab(date_part, "([0-9]+)D") * 86400
             + grab(time_part, "([0-9]+)H") * 3600
             + grab(time_part, "([0-9]+)M") * 60
             + grab(time_part, r"([0-9]+)(?:\.[0-9]*)?S"))
    return F.when(text.isNotNull(), total)


def day_count(text: Column) -> Column:
    """The number before ``D`` in the date part of an ISO 8601 duration, else 0."""
    date_part = F.regexp_extract(text, r"^P([^T]*)", 1)
    digits = F.regexp_extract(date_part, "([0-9]+)D", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def rate_thousandths(likes: Column, comments: Column, views: Column) -> Column:
    """Engagement in whole thousandths: rint((likes + comments) / views * 1000).

    Rounding is half to even on the scaled double (1/16 gives 62, 203/400 gives
    507).  Null when a count is null or views is 0, so no NaN or infinity can
    reach an average.  Keeping the rate as an integer lets means be summed
    exactly, independent of partitioning and summation order.
    """
    ratio = F.try_divide((likes + comments).cast("double"), views.cast("double"))
    return F.when(views != 0, F.rint(ratio * 1000).cast("bigint"))


def rate_from_thousandths(m: Column) -> Column:
    return m / F.lit(1000.0)


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """(likes + comments) / views rounded half to even to three decimals."""
    return rate_from_thousandths(rate_thousandths(likes, comments, views))


def mean_rate(sum_m: Column, count_m: Column) -> Column:
    """Mean of rounded rates from the exact sum and count of thousandths."""
    return F.try_divide(sum_m.cast("double"), count_m.cast("double")) / F.lit(1000.0)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def lag_micros(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)
