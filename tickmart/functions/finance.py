"""Financial ratios, market cap tiers and unit conversions for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum market cap in dollars for each tier, and the fallback tier below the lowest threshold.
MARKET_CAP_TIERS = {
    "Mega Cap": 200_000_000_000,
    "Large Cap": 10_000_000_000,
    "Mid Cap": 2_000_000_000,
}
SMALLEST_CAP_TIER = "Small Cap"

# Quarterly statement ratios as (numerator, denominator). They are not annualised.
STATEMENT_RATIOS = {
    "gross_margin": ("gross_profit", "revenue"),
    "operating_margin": ("operating_income", "revenue"),
    "net_margin": ("net_income", "revenue"),
    "roe": ("net_income", "total_assets - total_liabilities"),
    "roa": ("net_income", "total_assets"),
}


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return the ratio as a double: null if either input is null, otherwise 0 if the denominator is not positive."""
    return F.expr(
        f"""CASE WHEN ({denominator}) > 0 THEN double({numerator}) / double({denominator})
            WHEN ({denominator}) IS NOT NULL AND ({numerator}) IS NOT NULL THEN 0D END"""
    )


def ratio_or_null(numerator: str, denominator: str) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    return F.expr(
        f"CASE WHEN ({denominator}) > 0 THEN double({numerator}) / double({denominator}) END"
    )


def statement_ratios(*names: str) -> dict[str, Column]:
    """Build the named ratios (all five by default) from a statement's amount columns."""
    return {
        name: ratio_or_zero(*STATEMENT_RATIOS[name])
        for name in names or STATEMENT_RATIOS
    }


def open_to_close_return(
    open_price: str = "open_price", close_price: str = "close_price"
) -> Column:
    """Return the intraday change as a fraction of the opening price, or 0 if that price is not positive."""
    return ratio_or_zero(f"{close_price} - {open_price}", open_price)


def market_cap_tier(market_cap: str) -> Column:
    """Return the tier name for a market cap."""
    when_clauses = " ".join(
        f"WHEN {market_cap} >= {min_cap} THEN '{tier}'"
        for tier, min_cap in MARKET_CAP_TIERS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE '{SMALLEST_CAP_TIER}' END")


def to_trillions(amount: str) -> Column:
    """Convert an amount to trillions, as a double."""
    return F.expr(f"double({amount}) / 1e12")


def to_billions(amount: str) -> Column:
    """Convert a decimal amount to billions, as the double nearest to the exact value."""
    return F.expr(f"double({amount} * 0.000000001)")


def to_percent(fraction: str) -> Column:
    """Convert a decimal fraction to a percentage, as the double nearest to the exact value."""
    return F.expr(f"double({fraction} * 100)")
