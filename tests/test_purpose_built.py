"""Jobs built from their purpose: watermarked monthly ratios and bank risk profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import models

SCHEMA = ("submission_id long, bank_id string, metric_date date, tier1_capital double, "
          "risk_weighted_assets double, liquid_assets double, cash_outflows_30d double, "
          "non_performing_loans double, total_loans double, submitted_at timestamp_ntz, source_file string")


def _row(sid, bank, month, t1, arrived):
    return (sid, bank, month, t1, 100.0, 120.0, 100.0, 2.0, 50.0, arrived, "f.csv")


def test_profiles_cover_every_bank_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    monthly = jobs._monthly(spark, folder)
    first = models.bank_profile_clusters(monthly, k=4, seed=11)
    again = models.bank_profile_clusters(monthly, k=4, seed=11)
    banks = monthly.select("bank_id").distinct().count()
    rows = first.collect()
    assert len(rows) == banks == len({r.bank_id for r in rows})
    assert {r.profile for r in rows} <= {0, 1, 2, 3}
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))
    # Banks in the weakest profile breach the capital minimum more often than the others.
    shares = first.groupBy("profile").agg(F.avg("breach_share").alias("s")).collect()
    assert max(r.s for r in shares) > min(r.s for r in shares)
