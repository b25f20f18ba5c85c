"""Column rules on hand-picked values: durations, rounding, dates, counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tubelens.functions import columns as C


def evaluate(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_duration_rule(spark):
    cases = {"PT1H2M3S": 3723, "PT90M": 5400, "P1W": 0, "P2M": 120, "P1MT5M": 60, "PT1.5S": 5,
             "pt5m": 0, "junk": 0, "": 0, "P1DT2H3M4S": 7384, "P0D": 0, None: None}
    assert evaluate(spark, C.duration_seconds, list(cases)) == list(cases.values())


def test_full_duration_with_days(spark):
    cases = {"P1DT2H3M4S": 93784, "P3DT0H1M0S": 259260, "P1D": 86400, "PT1.5S": 1}
    assert evaluate(spark, C.full_duration_seconds, list(cases)) == list(cases.values())
    assert evaluate(spark, C.day_count, ["P2DT1H", "P0D", "PT5M", "P1W"]) == [2, 0, 0, 0]


@pytest.mark.parametrize("num,den,rate", [(1, 16, 0.062), (203, 400, 0.507), (1, 2000, 0.0),
                                          (161, 80, 2.013), (323, 80, 4.037), (0, 0, None), (5, 0, None)])
def test_rate_rounds_half_even_on_the_scaled_double(spark, num, den, rate):
    df = spark.createDataFrame([(num, 0, den)], "l long, c long, v long")
    assert df.select(C.engagement_rate(F.col("l"), F.col("c"), F.col("v"))).first()[0] == rate


def test_published_date_ignores_zones(spark):
    for zone in ["Asia/Tokyo", "America/Los_Angeles", "UTC"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = evaluate(spark, C.published_date,
                       ["2023-01-31T23:59:59Z", "2023-01-05T10:00:00.123456Z", "2023-02-30T00:00:00Z", "junk", None])
        assert [str(d) if d else None for d in got] == ["2023-01-31", "2023-01-05", None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_count_text(spark):
    assert evaluate(spark, C.is_count_text, ["0", "4000000000", "9223372036854775808", " 1", "1.0", "-1", "12\n"]) == \
        [True, True, False, False, False, False, False]
    assert evaluate(spark, C.count_value, ["4000000000", None]) == [4000000000, None]
    with pytest.raises(Exception):
        evaluate(spark, C.count_value, ["abc"])
