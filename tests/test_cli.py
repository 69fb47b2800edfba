"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from reelhouse.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "recommend_titles" in out and "ingest_export_stream" in out


def test_run_writes_parquet_and_csv(spark, sf0001, tmp_path):
    assert main(["count_by_type", sf0001, str(tmp_path / "p")]) == 0
    assert spark.read.parquet(str(tmp_path / "p")).count() >= 1
    assert main(["top_by_score", sf0001, str(tmp_path / "c"), "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(str(tmp_path / "c")).count() == 10
