"""The command-line entry point."""

from __future__ import annotations

import pytest

from dispatchlens.__main__ import available, main
from tests.conftest import table_dir


def test_lists_every_report_and_no_helper(capsys):
    reports = available()
    assert {"state_scorecard", "slice_report", "streaming_status_counts", "seller_scorecard"} <= set(reports)
    assert not {"master_of", "delivered_of", "_mart_dir"} & set(reports)
    assert main(["--list"]) == 0
    assert "state_late_ranking" in capsys.readouterr().out


def test_runs_a_report(spark, capsys, tmp_path):
    assert main(["worst_late_rate", table_dir("sf0.001"), "--show", "1"]) == 0
    assert "max_pct_late" in capsys.readouterr().out
    out = str(tmp_path / "ranking")
    assert main(["state_late_ranking", table_dir("sf0.001"), "--write", out]) == 0
    assert spark.read.parquet(out).count() > 0
    # An existing path is only replaced when asked to.
    with pytest.raises(Exception):
        main(["state_late_ranking", table_dir("sf0.001"), "--write", out])
    assert main(["state_late_ranking", table_dir("sf0.001"), "--write", out, "--overwrite"]) == 0


def test_selection_reaches_the_report(spark, tmp_path):
    out = f"{tmp_path}/slice"
    selection = ["--state", "SP", "--status", "Late", "--min-orders", "1", "--top", "2"]
    assert main(["slice_report", table_dir("sf0.001"), "--write", out, *selection]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r["key"] for r in rows if r["section"] == "states"} == {"SP"}
    assert len({r["key"] for r in rows if r["section"] == "top_categories"}) == 2
    with pytest.raises(SystemExit):
        main(["order_status_counts", table_dir("sf0.001"), "--top", "2"])
