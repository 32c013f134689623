"""The wide financials table has a column for every field found, with values as they were written."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerlens import jobs


class _Number(str):
    """A JSON number as it was written."""


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return _compact(value)


def _compact(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _cells(body: str) -> list[tuple]:
    """Position, dot-joined name and text of every leaf, by Python's own JSON reader."""
    try:
        found = json.loads(body, parse_int=_Number, parse_float=_Number)
    except ValueError:
        return []
    records = found.get("data") if isinstance(found, dict) else None

    def leaves(value, path):
        if isinstance(value, dict):
            for name, inner in value.items():
                yield from leaves(inner, (*path, name))
        elif value is not None:
            yield ".".join(path), _text(value)

    return [(at, *leaf) for at, record in enumerate(records or []) for leaf in leaves(record, ())]


def _payloads(spark, bodies: list[str]):
    return (spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
            .withColumns({"http_status": F.lit(200), "fetched_at": F.lit(None).cast("timestamp_ntz")}))


# Invented responses: fields seen once, odd names, nested and mixed kinds, numbers in several spellings.
BODIES = [
    '{"data": [{"score": 1.50, "data": {"CERT": 007, "A b": "x: 1, 2"}}]}'.replace("007", "7"),
    r'{"data": [{"score": 1E3, "data": {"Cert": -0.10, "quote\"d": "say \"5\", {\"q\":1}", "list": [1.0, "2", {"k": 3.00}], "none": null}}]}',
    '{"data": [{"data": {"deep": {"x": {"y": 12345678901234567890.10}}, "ok": true}}, {"data": {"deep": "flat", "ok": false, "tick`": ""}}]}',
    '{"data": [{"data": {"deep": {"x": 9.0}, "only,here;(=)": " blanks "}, "position": 4, "score": null}], "totals": {"count": 2}}',
    '{"data": []}', '{"data": [{"data": {"cut": 1', '{"meta": 1}', "<html>5</html>",
]


def test_cells_of_the_saved_responses(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = jobs.financials_full_width(spark, folder)
    rows = spark.read.parquet(f"{folder}/fdic_payloads.parquet").where("http_status = 200").select("payload_id", "body").collect()
    want = sorted((r.payload_id, *cell) for r in rows for cell in _cells(r.body))
    assert sorted(map(tuple, got.collect())) == want and len(want) > 1000
    profile = {f"data.{r.field}": r.records - r.nulls for r in jobs.fdic_field_profile(spark, folder).collect()}
    counts = {r.field: r["count"] for r in got.where(F.col("field").startswith("data.")).groupBy("field").count().collect()}
    assert counts == {name: n for name, n in profile.items() if n}
