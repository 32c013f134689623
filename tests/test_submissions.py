"""Latest-sheet selection and submission history on small made-up submissions."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from ledgerlens.operators import sheets

SCHEMA = ("submission_id long, bank_id string, metric_date date, tier1_capital double, "
          "risk_weighted_assets double, liquid_assets double, cash_outflows_30d double, "
          "non_performing_loans double, total_loans double, submitted_at timestamp_ntz, source_file string")
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
T = [dt.datetime(2024, 2, d) for d in range(1, 10)]
NAN = float("nan")
# Made-up submissions: a revision, an exact re-delivery, a padded id, a tie on
# submitted_at, a NULL key, a NaN amount and a zero divisor.
ROWS = [
    (1, "001", D1, 10.0, 100.0, 5.0, 4.0, 1.0, 50.0, T[0], "a.csv"),
    (2, " 001 ", D1, 12.0, 100.0, 5.0, 4.0, 1.0, 50.0, T[2], "b.csv"),
    (2, " 001 ", D1, 12.0, 100.0, 5.0, 4.0, 1.0, 50.0, T[2], "b.csv"),
    (3, "002", D1, 8.0, 100.0, 5.0, 0.0, 1.0, 50.0, T[1], "c.csv"),
    (4, "002", D1, 9.0, 100.0, 5.0, 4.0, NAN, 50.0, T[1], "d.csv"),
    (5, None, D2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, T[3], "e.csv"),
    (6, "003", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, T[3], "f.csv"),
    (7, "003", D2, -1.0, 10.0, None, 1.0, 1.0, 1.0, T[4], "g.csv"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_latest_picks_latest_then_larger_id(raw):
    rows = {(r.bank_id, r.metric_date): r for r in sheets.latest_sheets(raw, with_versions=True).collect()}
    assert set(rows) == {("001", D1), ("002", D1), ("003", D2)}
    assert rows[("001", D1)].submission_id == 2 and rows[("001", D1)].versions == 2
    assert rows[("002", D1)].submission_id == 4 and rows[("002", D1)].versions == 2


def test_latest_is_order_independent(spark):
    picks = set()
    for perm in itertools.islice(itertools.permutations(ROWS), 0, 720, 97):
        df = spark.createDataFrame(list(perm), SCHEMA).coalesce(1)
        picks.add(tuple(sorted((r.bank_id, str(r.metric_date), r.submission_id)
                               for r in sheets.latest_sheets(df).collect())))
    assert len(picks) == 1


def test_redelivery_and_restatement(raw):
    red = raw.sparkSession.createDataFrame(ROWS, SCHEMA)
    r = {x.submission_id: x for x in sheets.redelivery_report(red).collect()}
    assert set(r) == {2} and r[2].copies == 2 and r[2].identical
    hist = {(x.bank_id, x.metric_date): x for x in sheets.restatement_history(raw).collect()}
    assert hist[("001", D1)].versions == 2
    assert hist[("001", D1)].changed_columns == ["tier1_capital"]
    assert hist[("002", D1)].changed_columns == ["tier1_capital", "cash_outflows_30d", "non_performing_loans"]


def test_validation_issues(raw):
    got = {r.submission_id: r.issues for r in sheets.balance_sheet_validation(raw).collect()}
    assert got[2] == ["padded_bank_id"]
    assert got[3] == ["zero_denominator"]
    assert got[4] == ["nan_amount"]
    assert got[5] == ["null_bank_id"]
    assert got[6] == ["null_metric_date"]
    assert got[7] == ["negative_amount", "null_amount"]
    assert 1 not in got


def test_duplicate_keys_and_late(raw):
    dup = {(r.bank_id, r.metric_date): r for r in sheets.duplicate_key_report(raw).collect()}
    assert dup[("002", D1)].rows == 2 and dup[("002", D1)].join_rows == 8
    assert (" 001 ", D1) in dup and dup[(" 001 ", D1)].submissions == 1
    late = {r.submission_id: r for r in sheets.late_submissions(raw, late_days=30).collect()}
    assert set(late) == {1, 2, 3, 4}
    assert late[2].is_revision and not late[1].is_revision and late[4].is_revision


def test_scorecard_counts(raw):
    card = {r.bank_id: r for r in sheets.data_quality_scorecard(raw).collect()}
    a = card["001"]
    assert (a.rows, a.submissions, a.periods, a.redelivered, a.revisions) == (3, 2, 1, 1, 1)
    c = card["003"]
    assert (c.rows, c.submissions, c.periods, c.revisions, c.null_amount_rows) == (2, 2, 1, 0, 1)
