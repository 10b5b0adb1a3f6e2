"""Budget features and outcome columns derived from revenue."""

from __future__ import annotations

from pyspark.sql.functions import col, log1p, try_divide

from reelcast.films import budget_tier
from reelcast.functions.columns import NamedColumns, flag


def budget_features() -> NamedColumns:
    """Return the log budget and one flag per budget tier."""
    tier = budget_tier()
    return {
        "log_budget": log1p("budget"),
        **{
            f"is_{name}_budget": flag(tier == name)
            for name in ("low", "mid", "blockbuster")
        },
    }


def outcome_columns() -> NamedColumns:
    """Return log revenue (the model target), ROI (profit / budget), profit and a profitability flag."""
    profit = col("revenue") - col("budget")
    return {
        "log_revenue": log1p("revenue"),
        "roi": try_divide(profit, col("budget")),
        "profit": profit,
        "is_profitable": flag(profit > 0),
    }
