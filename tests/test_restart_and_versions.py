"""Stored tables stay bounded, and a stopped monthly run goes on where it ended."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest

from ledgerlens.plans import runs
from ledgerlens.sources.tables import read_table

STEPS = ["financials", "balance_sheets", "car_metrics", "lcr_metrics", "npl_metrics"]


def test_many_runs_leave_few_files_and_the_previous_version(spark, tmp_path):
    root, before, sizes = str(tmp_path / "table"), None, []
    for run in range(10):
        now = runs.write_versioned(spark.range(run, run + 3).coalesce(1), root)
        assert sorted(r.id for r in runs.read_versioned(spark, root).collect()) == [run, run + 1, run + 2]
        if before is not None:
            assert sorted(r.id for r in before.collect()) == [run - 1, run, run + 1]
        before = now
        sizes.append(len([p for p in Path(root).rglob("part-*") if p.is_file()]))
    assert sizes[-1] == sizes[3] == 2 * runs.KEPT_VERSIONS


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    root = str(tmp_path / "table")
    assert runs.read_versioned(spark, root) is None
    runs.write_versioned(spark.range(2), root)
    spark.range(9).write.parquet(f"{root}/v=1")  # what a stopped run leaves behind
    assert runs.read_versioned(spark, root).count() == 2
    assert runs.write_versioned(spark.range(4), root).count() == 4


@pytest.mark.parametrize("stop_at", STEPS[1::2])
def test_a_rerun_skips_finished_steps(spark, data_dir, tmp_path, monkeypatch, stop_at):
    folder, done = f"{data_dir}/sf0.001", []
    url = f"jdbc:derby:memory:m{uuid.uuid4().hex};create=true"
    real = runs.Steps.run

    def watched(self, name, work):
        if name == stop_at and stop_at not in done:
            done.append(name)
            raise RuntimeError("stopped")
        ran = real(self, name, work)
        done.append(name if ran else f"{name} skipped")

    monkeypatch.setattr(runs.Steps, "run", watched)
    types = ", ".join(f"{c} VARCHAR(40)" for c in ("car", "lcr", "npl", "car_delta", "lcr_delta", "npl_delta"))
    reads = types.replace("VARCHAR(40)", "DOUBLE")

    def run():
        return runs.monthly_regulatory_run(
            read_table(spark, folder, "balance_sheets"), read_table(spark, folder, "fdic_payloads"), str(tmp_path), url,
            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, dt.datetime(2025, 1, 31), column_types=f"bank_id VARCHAR(64), {types}", read_types=reads)

    with pytest.raises(RuntimeError, match="stopped"):
        run()
    first = sorted(map(str, run().collect()))
    at = STEPS.index(stop_at)
    assert done == [*STEPS[:at], stop_at, *(f"{s} skipped" for s in STEPS[:at]), *STEPS[at:]]
    done.clear()
    done.append(stop_at)
    assert sorted(map(str, run().collect())) == first and done[1:] == [f"{s} skipped" for s in STEPS]
