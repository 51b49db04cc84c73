"""The command line runs the layer jobs and reports."""

from __future__ import annotations

from clickflow.__main__ import REPORTS, main
from tests.conftest import data_dir
from tests.fixtures import land_dirty_files


def test_refresh_then_report(spark, scratch, capsys):
    land_dirty_files(f"{scratch}/landing")
    main(["refresh", "--root", scratch])
    out = capsys.readouterr().out
    assert "bronze: 19 rows" in out and "silver: 12 rows" in out and "daily_kpis: 4 rows" in out
    main(["report", "funnel_dropoff", "--tables", data_dir("sf0.001"), "--show", "5"])
    assert "page_view" in capsys.readouterr().out
    assert {"daily_kpis", "session_funnel", "merge_into_silver"} <= set(REPORTS)
