"""The three regulatory ratios, described once as data.

Percentages and fractions are stored separately because ``0.14 * 100`` is not
exactly ``14.0`` in binary floating point.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Ratio:
    """One balance-sheet ratio with its benchmark and regulatory limit."""

    metric: str  # label used in long tables: CAR, LCR, NPL
    fraction_column: str  # column name of the unrounded fraction
    percent_column: str  # column name of the rounded percentage
    numerator: str
    denominator: str
    benchmark_pct: float  # benchmark stated as a percentage
    benchmark_fraction: float  # the same benchmark as a fraction
    limit_pct: float  # regulatory minimum (or ceiling guideline) as a percentage
    limit_fraction: float
    higher_is_better: bool  # False for NPL, where the benchmark is a ceiling
    limit_text: str  # how the report states the limit


# Capital adequacy: tier 1 capital over risk-weighted assets; benchmark 14%, minimum 8%.
CAR = Ratio("CAR", "car", "car", "tier1_capital", "risk_weighted_assets",
            14.0, 0.14, 8.0, 0.08, True, "8%")
# Liquidity coverage: liquid assets over 30-day cash outflows; benchmark 120%, minimum 100%.
LCR = Ratio("LCR", "lcr", "lcr", "liquid_assets", "cash_outflows_30d",
            120.0, 1.2, 100.0, 1.0, True, "100%")
# Non-performing loans over total loans; benchmark ceiling 1.5%, guideline below 5%.
NPL = Ratio("NPL", "npl", "npl_ratio", "non_performing_loans", "total_loans",
            1.5, 0.015, 5.0, 0.05, False, "< 5% (guideline)")

RATIOS = (CAR, LCR, NPL)

# The six balance-sheet amounts in the order of the submitted CSV header.
AMOUNTS = (
    "tier1_capital",
    "risk_weighted_assets",
    "liquid_assets",
    "cash_outflows_30d",
    "non_performing_loans",
    "total_loans",
)
DENOMINATORS = ("risk_weighted_assets", "cash_outflows_30d", "total_loans")

KEY = ("bank_id", "metric_date")
