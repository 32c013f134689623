"""The command-line runner and the size-based session settings."""

from __future__ import annotations

from ledgerlens.__main__ import available, main
from ledgerlens.session import scale_settings


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available())
    assert "benchmark_comparison" in listed and "breach_streaks" in listed


def test_runner_writes_a_job_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "cmp")
    assert main(["benchmark_comparison", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_scale_settings_bounds():
    small = scale_settings(1024)
    huge = scale_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(huge["spark.sql.shuffle.partitions"]) > 50_000
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
