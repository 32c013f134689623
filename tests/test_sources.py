"""CSV files, saved response files, nested flattening and database queries."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from ledgerlens.functions.text import flatten_columns
from ledgerlens.plans import runs
from ledgerlens.sources import  sheet_csv


def test_csv_files_keep_leading_zeros(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # A made-up upload: the identifier has leading zeros that inference would drop.
    (src / "a.csv").write_text(sheet_csv.HEADER + "\n007,2024-01-01,800000,5000000,1200000,900000,150000,3000000\n")
    landed = runs.ingest_csv_files(spark, str(src), str(tmp_path / "out"))
    row = landed.first()
    assert row.bank_id == "007" and row.metric_date == dt.date(2024, 1, 1) and row.tier1_capital == 800000.0
    inferred = runs.ingest_csv_files(spark, str(src), str(tmp_path / "out2"), infer=True).first()
    assert inferred.bank_id == 7
    again = runs.ingest_csv_files(spark, str(src), str(tmp_path / "out"))
    assert again.count() == 1


def test_flatten_columns(spark):
    df = spark.createDataFrame([((1, ("x", 2.0)),)], "data struct<CERT:int, inner:struct<NAME:string, V:double>>")
    flat = flatten_columns(df)
    assert flat.columns == ["data.CERT", "data.inner.NAME", "data.inner.V"]
    assert tuple(flat.first()) == (1, "x", 2.0)
