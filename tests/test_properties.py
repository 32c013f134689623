"""Property checks on generated balance sheets (Hypothesis) and rerun idempotence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import sheets
from ledgerlens.plans import runs
from ledgerlens.sources import sheet_csv

SCHEMA = ("bank_id string, metric_date date, tier1_capital double, risk_weighted_assets double, "
          "liquid_assets double, cash_outflows_30d double, non_performing_loans double, total_loans double")

amount = st.one_of(st.none(), st.just(0.0), st.integers(-1000, 10_000_000).map(float))
sheet = st.tuples(
    st.sampled_from(["001", "002", "003", "004"]),
    st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]),
    amount, amount, amount, amount, amount, amount,
)


def unique_keys(rows):
    seen, out = set(), []
    for r in rows:
        if r[:2] not in seen:
            seen.add(r[:2])
            out.append(r)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3), st.integers(0, 1)), min_size=1, max_size=10))
def test_latest_sheet_ignores_copies_and_order(spark, events):
    # Made-up submissions: (submission id, arrival day, key choice); copies repeat an id.
    rows = []
    for sid, day, key in events:
        rows.append((sid, ["001", "002"][key], dt.date(2024, 1, 1), float(sid), 1.0, 1.0, 1.0, 1.0, 1.0,
                     dt.datetime(2024, 1, 10 + day), "f.csv"))
    by_id = {r[0]: r for r in rows}
    rows = [by_id[r[0]] for r in rows]  # copies of one id are identical
    schema = ("submission_id long, bank_id string, metric_date date, tier1_capital double, "
              "risk_weighted_assets double, liquid_assets double, cash_outflows_30d double, "
              "non_performing_loans double, total_loans double, submitted_at timestamp_ntz, source_file string")
    forward = sheets.latest_sheets(spark.createDataFrame(rows, schema), with_versions=True).collect()
    backward = sheets.latest_sheets(spark.createDataFrame(rows[::-1] + rows, schema), with_versions=True).collect()
    assert sorted(map(str, forward)) == sorted(map(str, backward))
    for r in forward:
        same_key = [x for x in by_id.values() if x[1] == r.bank_id]
        best = max(same_key, key=lambda x: (x[9], x[0]))
        assert r.submission_id == best[0] and r.versions == len(same_key)


def test_metrics_run_twice_gives_the_same_outputs(spark, tmp_path):
    # Made-up upload lines, including a wrong field count.
    lines = spark.createDataFrame(
        [("u/a.csv", 1, sheet_csv.HEADER), ("u/a.csv", 2, "001,2024-01-01,10,100,120,100,1,50"),
         ("u/a.csv", 3, "002,2024-01-01,5,100,90,100,3,50"), ("u/a.csv", 4, "003,2024-01-01,1,2")],
        "file_name string, line_no int, line string",
    )
    out = str(tmp_path / "run")
    first = sorted(map(str, runs.metrics_run(lines, out).collect()))
    second = sorted(map(str, runs.metrics_run(lines, out).collect()))
    assert first == second and len(first) == 2
    for name in ("balance_sheets", "car_metrics", "lcr_metrics", "npl_metrics"):
        assert spark.read.parquet(f"{out}/{name}").count() == 2
    assert spark.read.parquet(f"{out}/rejected_lines").count() == 1
