"""Similar channels within their error bound, and compacted landings that lose nothing a report needs."""

from __future__ import annotations

import pytest

from tests import landing_rows as rows
from tests.conftest import normalised_rows
from tubelens.operators import metrics, playlists, quality
from tubelens.plans.compact import compact_landing
from tubelens.sources.landing import read_landing


def test_compacted_landing_gives_the_same_reports(spark, tmp_path, sf0001):
    whole = read_landing(spark, sf0001)
    counts = {r.source: r for r in compact_landing(whole, str(tmp_path / "once")).collect()}
    assert all(r.lines == r.kept + r.repeated + r.replaced + r.unneeded for r in counts.values())
    small = read_landing(spark, str(tmp_path / "once"))
    assert {r.source: r.kept for r in counts.values()} == {
        source: small.table(table).count() for source, table in quality.SOURCE_TABLES.items()}
    for report in (metrics.monthly_report, playlists.playlist_page_gaps, quality.unlanded_requests):
        assert normalised_rows(report(small).collect()) == normalised_rows(report(whole).collect())
    again = compact_landing(small, str(tmp_path / "twice")).collect()
    assert all(r.lines == r.kept == counts[r.source].kept for r in again)


def test_empty_tables_are_accounted_for(spark, tmp_path):
    def clear(tables):
        tables["video_responses"].clear()
        tables["status_responses"].clear()

    lnd = read_landing(spark, rows.write(str(tmp_path / "landing"), rows.variant(clear)), fmt="json")
    found = {r.source: tuple(r)[1:] for r in compact_landing(lnd, str(tmp_path / "out")).collect()}
    assert found["status"] == found["video"] == (0, 0, 0, 0, 0) and found["channel"] == (4, 4, 0, 0, 0)
