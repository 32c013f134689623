"""White space and blanks in saved responses and CSV exports; all rows are made up."""

from __future__ import annotations

from ledgerlens import jobs
from ledgerlens.session import scale_settings
from ledgerlens.sources.sinks import write_csv


def test_csv_keeps_blanks_around_values(spark, tmp_path):
    write_csv(spark.createDataFrame([(" Bank A ",)], "name string"), str(tmp_path / "csv"))
    assert spark.read.csv(str(tmp_path / "csv"), header=True).first().name == " Bank A "


def test_metric_tables_are_replaced(spark, data_dir):
    first, again = (jobs.capital_adequacy(spark, f"{data_dir}/sf0.001") for _ in range(2))
    assert first.count() == again.count() > 0


def test_shuffle_partitions_follow_the_input():
    assert int(scale_settings(100 * 1024**4)["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
