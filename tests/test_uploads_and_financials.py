"""Landing uploaded CSV lines and flattening saved API responses."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans import runs
from ledgerlens.sources import sheet_csv

HEADER = sheet_csv.HEADER
# Made-up upload lines covering the dirty cases of real uploads.
LINES = [
    ("u/a.csv", 1, "\ufeff" + HEADER + "\r"),
    ("u/a.csv", 2, ' "007" ,2024-01-01,"1,200",5,6,7,8,9\r'),
    ("u/a.csv", 3, "# comment\r"),
    ("u/a.csv", 4, "\r"),
    ("u/a.csv", 5, "010,01/31/2024,1,2,3,4,5\r"),
    ("u/a.csv", 6, "010,2024-02-30,N/A,,3.5,-4,+5,6\r"),
    ("u/a.csv", 7, "010,2024-02-30,N/A,,3.5,-4,+5,6\r"),
    ("u/b.csv", 1, HEADER),
    ("u/b.csv", 2, "x,2024-01-01,1,2,3,4,5,6,extra"),
    ("u/b.csv", 3, ",2024-03-01,1,2,3,4,5,6.25"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_landing(spark):
    rows = {(r.file_name, r.line_no): r for r in sheet_csv.land_lines(lines(spark)).collect()}
    assert set(rows) == {("u/a.csv", 2), ("u/a.csv", 6), ("u/a.csv", 7), ("u/b.csv", 3)}
    r = rows[("u/a.csv", 2)]
    assert r.bank_id == "007" and str(r.metric_date) == "2024-01-01" and r.tier1_capital is None
    assert r.risk_weighted_assets == 5.0
    r = rows[("u/a.csv", 6)]
    assert r.metric_date is None and r.liquid_assets == 3.5 and r.cash_outflows_30d == -4.0
    assert rows[("u/b.csv", 3)].bank_id is None and rows[("u/b.csv", 3)].total_loans == 6.25


def test_quarantine_and_audit(spark):
    q = {(r.file_name, r.line_no): r.reasons for r in sheet_csv.line_quarantine(lines(spark)).collect()}
    assert q[("u/a.csv", 2)] == ["bad_amount"]
    assert q[("u/a.csv", 5)] == ["field_count"]
    assert q[("u/a.csv", 6)] == ["bad_amount", "bad_date", "empty_amount"]
    assert q[("u/b.csv", 3)] == ["empty_bank_id"]
    audit = {r.file_name: r for r in sheet_csv.file_audit(lines(spark)).collect()}
    a = audit["u/a.csv"]
    assert (a.lines, a.has_bom, a.crlf, a.header_ok, a.skipped, a.landed, a.rejected, a.clean, a.repeated) == (
        7, True, True, True, 2, 3, 1, 0, 1)
    for r in audit.values():
        assert r.lines == 1 + r.skipped + r.landed + r.rejected


# Made-up API responses: a good one with a repeated record and numbers sent
# as strings, a cut-off body, an error page and empty or missing data.
BODIES = [
    (1, 200, '{"data": [{"score": 2, "data": {"CERT": 10, "REPDTE": 20240331, "ID": "10_20240331", '
             '"NAME": "A, B", "ASSET": "1500", "NCLNLSR": "1.25", "X": 1}}, '
             '{"score": 1, "data": {"CERT": 10, "REPDTE": "20240331", "ID": "10_20240331", "ASSET": 1600}}]}'),
    (2, 200, '{"data": [{"score": 1, "data": {"CERT": 11'),
    (3, 500, "<html>error</html>"),
    (4, 200, '{"data": []}'),
    (5, 200, '{"meta": {}}'),
]


def payloads(spark):
    df = spark.createDataFrame(BODIES, "payload_id long, http_status int, body string")
    return df.withColumn("fetched_at", F.lit("2024-05-01 00:00:00").cast("timestamp_ntz"))


def test_a_folder_of_files_lands_like_its_lines(spark, tmp_path):
    """Line 1 is the header even if it is blank, in files that several tasks read; the files are made up."""
    row = "{:09d},2024-01-01,1,2,3,4,5,6"
    files = {
        "a b+c/blank first.csv": ["", row.format(1), "", row.format(2)],
        "a b+c/marked.csv": ["\ufeffbank_id,metric_date", row.format(3), "# note", "one,field"],
        "long.csv": [row.format(0), *map(row.format, range(10, 400))],
        "header only.csv": ["bank_id"],
    }
    for name, lines in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    table = spark.createDataFrame([(n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines)],
                                  "file_name string, line_no int, line string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = runs.ingest_csv_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sheet_csv.land_lines(table).drop("line_no").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr) and len(got) == 393
