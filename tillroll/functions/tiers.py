"""Customer classification rules of the customer-day summary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds: two purchases make a loyal customer-day; spend of 100 and
# 500 EUR start the Standard and Premium tiers.
LOYAL_PURCHASES = 2
STANDARD_SPEND = 100
PREMIUM_SPEND = 500

# Tier labels, from highest spend to lowest.
PREMIUM, STANDARD, ECONOMY = "Premium", "Standard", "Economy"


def loyalty_flag(purchases: Column, min_purchases: int = LOYAL_PURCHASES) -> Column:
    """True when a customer-day has at least ``min_purchases`` purchases; never NULL."""
    return F.coalesce(purchases >= F.lit(min_purchases), F.lit(False))


def spend_tier(spend: Column, standard: int = STANDARD_SPEND, premium: int = PREMIUM_SPEND) -> Column:
    """'Premium' from ``premium`` EUR, 'Standard' from ``standard``, else 'Economy' (NULL too)."""
    return (
        F.when(spend >= F.lit(premium), F.lit(PREMIUM))
        .when(spend >= F.lit(standard), F.lit(STANDARD))
        .otherwise(F.lit(ECONOMY))
    )
