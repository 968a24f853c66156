"""Risk tiers, their planned actions and the two-way retention decision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability bands: above 0.7 is high, 0.4 to 0.7 inclusive is medium, below 0.4 is low.
HIGH_RISK_ABOVE = 0.7
MEDIUM_RISK_FROM = 0.4

# Planned business action per risk tier.
TIER_ACTIONS = {
    "high": "retention offer",
    "medium": "success team outreach",
    "low": "upsell campaign",
}
TIER_ORDER = ["high", "medium", "low"]

# Two-way decision by predicted class.
CLASS_ACTIONS = {1: "retention campaign", 0: "standard engagement"}


def risk_tier(probability: Column) -> Column:
    """'high', 'medium' or 'low'; NULL probability gives NULL."""
    return (F.when(probability > HIGH_RISK_ABOVE, "high")
            .when(probability >= MEDIUM_RISK_FROM, "medium")
            .when(probability.isNotNull(), "low"))


def tier_action(tier: Column) -> Column:
    out = None
    for name, action in TIER_ACTIONS.items():
        out = (F.when(tier == name, action) if out is None else out.when(tier == name, action))
    return out


def class_action(churn_risk: Column) -> Column:
    return (F.when(churn_risk == 1, CLASS_ACTIONS[1])
            .when(churn_risk.isNotNull(), CLASS_ACTIONS[0]))


def percent_text(probability: Column) -> Column:
    """100 × p rounded half up to two decimals, followed by '%' (e.g. '18.00%')."""
    scaled = F.round((probability * 100).cast("decimal(38,10)"), 2)
    return F.concat(F.format_number(scaled, 2).cast("string"), F.lit("%"))
