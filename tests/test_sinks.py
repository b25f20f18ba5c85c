"""Table replacement at a JDBC target (embedded in-process Derby) and in folders."""

from __future__ import annotations

import uuid

import pytest

from tests import landing_rows as rows
from tubelens.plans import extract, pipeline
from tubelens.sinks.tables import read_table, replace_table
from tubelens.sources.landing import read_landing


def derby_url() -> str:
    return f"jdbc:derby:memory:tubelens{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_run_writes_and_replaces(spark, tmp_path):
    lnd = read_landing(spark, rows.write(str(tmp_path / "l"), rows.golden()), fmt="json")
    url = derby_url()
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    report = pipeline.run(spark, lnd, url, "monthly_metrics", options)
    assert report.count() == 4
    counts = {}
    for name in extract.STAGED_ORDER:
        counts[name] = read_table(spark, url, name, jdbc_options=options).count()
    assert counts == {"channel_data": 3, "video_data": 7, "channel_to_video": 7}
    # A second write replaces rows and schema.
    replace_table(spark.createDataFrame([(1,)], "x int"), url, "monthly_metrics", options)
    again = read_table(spark, url, "monthly_metrics", jdbc_options=options)
    assert [c.lower() for c in again.columns] == ["x"] and again.count() == 1


def test_failing_plan_keeps_old_table(spark, tmp_path):
    target = str(tmp_path / "out")
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), target, "t")
    failing = spark.range(3).selectExpr("raise_error('boom') AS x")
    with pytest.raises(Exception):
        replace_table(failing, target, "t")
    assert sorted(r.x for r in spark.read.parquet(target + "/t").collect()) == [1, 2]
