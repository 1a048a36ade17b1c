"""The command-line runner."""

from __future__ import annotations

from roadlens.__main__ import main


def test_list_and_run(spark, sf0001, scratch, capsys):
    assert main(["--list"]) == 0
    assert "journey_distance" in capsys.readouterr().out
    assert main(["incidents_by_status", sf0001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
