"""Business labels used in reports, and the classification rules that assign them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, isnotnull, lit, when

from salesvane.functions.numbers import ColumnOrName, as_column

# Quartile labels, lowest first.
QUARTILE_LABELS = (
    "Bottom Quartile (Bottom 25%)",
    "Second Quartile",
    "Third Quartile",
    "Top Quartile (Top 25%)",
)

# Quadrants of the revenue and growth matrix.
STAR = "Star (High Revenue, High Growth)"
CASH_COW = "Cash Cow (High Revenue, Low Growth)"
QUESTION_MARK = "Question Mark (Low Revenue, High Growth)"
DOG = "Dog (Low Revenue, Low Growth)"
UNCLASSIFIED = "Unclassified"

# Customer types.
CONSUMER = "Individual Consumer"
BUSINESS = "Business Account"

# Customer value segments, and the months of inactivity after which a customer counts as lapsed.
CHAMPIONS = "Champions (Retain & Reward)"
BIG_SPENDERS = "Big Spenders (Increase Frequency)"
LOYAL = "Loyal Customers (Upsell)"
PROMISING = "Promising (Develop)"
AT_RISK = "At Risk (Win Back)"
REQUIRES_ATTENTION = "Requires Attention"
NEW = "New"
LAPSE_MONTHS = 12

# Cross-sell priorities, highest first.
PRIORITY_LABELS = ("High Priority (Top 25%)", "Medium Priority", "Low Priority")

# Strategies recommended by the territory scorecard, and the score thresholds that select them.
ACCELERATE = "Accelerate Investment"
IMPROVE_EFFICIENCY = "Improve Operational Efficiency"
DIVERSIFY = "Market Saturation - Diversify"
ACQUIRE_CUSTOMERS = "Focus on Customer Acquisition"
BALANCED = "Balanced Growth Strategy"
WEAK_SCORE = 25
MIDDLE_SCORE = 50
STRONG_SCORE = 75

# Investment tiers (highest first), the minimum opportunity scores for the first three tiers, and
# the budget percentages stated in the tier labels.
TIER_LABELS = (
    "Tier 1: Aggressive Growth (35% of budget)",
    "Tier 2: Steady Growth (40% of budget)",
    "Tier 3: Maintain (20% of budget)",
    "Tier 4: Monitor Only (5% of budget)",
)
TIER_THRESHOLDS = (14, 11, 8)
TIER_PERCENTAGES = (35, 40, 20, 5)


def first_match(rules: Iterable[tuple[str, Column]], default: str) -> Column:
    """Return the label of the first matching rule, or ``default``. Null conditions don't match."""
    (label, condition), *remaining_rules = rules
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_by_threshold(
    value: ColumnOrName, thresholds: Sequence[Column | int], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold the value meets, defaulting to the last label."""
    conditions = (as_column(value) >= threshold for threshold in thresholds)
    return first_match(zip(labels[:-1], conditions, strict=True), labels[-1])


def quartile_label(quartile: ColumnOrName) -> Column:
    """Map a quartile number (1 to 4) to its label."""
    return element_at(lit(list(QUARTILE_LABELS)), as_column(quartile).cast("int"))


def customer_type(store_id: ColumnOrName = "store_id") -> Column:
    """Classify a customer as a business if it has a store id, otherwise as a consumer."""
    return when(isnotnull(store_id), BUSINESS).otherwise(CONSUMER)


def classify_quadrant(high_revenue: Column, high_growth: Column) -> Column:
    """Return the quadrant label in the revenue and growth matrix."""
    rules = {
        STAR: high_revenue & high_growth,
        CASH_COW: high_revenue & ~high_growth,
        QUESTION_MARK: ~high_revenue & high_growth,
    }
    return first_match(rules.items(), DOG)


# The (revenue, frequency) tertiles that qualify for each segment, regardless of recency.
_SEGMENT_TERTILES = {
    CHAMPIONS: (3, [2, 3]),
    BIG_SPENDERS: (3, [1]),
    LOYAL: (2, [3]),
    PROMISING: (1, [3]),
}


def classify_value_segment(
    revenue_tertile: Column, frequency_tertile: Column, lapsed: Column
) -> Column:
    """Return an account's segment. Value rules take precedence over recency, even if lapsed."""
    value_rules = [
        (segment, (revenue_tertile == revenue) & frequency_tertile.isin(frequencies))
        for segment, (revenue, frequencies) in _SEGMENT_TERTILES.items()
    ]
    return first_match([*value_rules, (AT_RISK, lapsed)], REQUIRES_ATTENTION)


def classify_cross_sell_priority(
    target_count: ColumnOrName, threshold: Column, medium_ratio: float = 0.5
) -> Column:
    """Return high priority from ``threshold``, medium from ``medium_ratio`` of it, else low."""
    return label_by_threshold(
        target_count, [threshold, threshold * medium_ratio], PRIORITY_LABELS
    )


def recommend_strategy(
    growth: Column, profit: Column, customers: Column, revenue: Column
) -> Column:
    """Return the recommended strategy for a territory based on its 0 to 100 scores."""
    is_high_growth = growth > STRONG_SCORE
    is_low_growth = growth < WEAK_SCORE
    rules = {
        ACCELERATE: is_high_growth & (profit > STRONG_SCORE),
        IMPROVE_EFFICIENCY: is_high_growth & (profit < MIDDLE_SCORE),
        DIVERSIFY: is_low_growth & (revenue > STRONG_SCORE),
        ACQUIRE_CUSTOMERS: customers < MIDDLE_SCORE,
    }
    return first_match(rules.items(), BALANCED)


def investment_tier(
    score: ColumnOrName, thresholds: Sequence[int] = TIER_THRESHOLDS
) -> Column:
    """Map an opportunity score to a tier. The label's budget share is a target, not enforced."""
    return label_by_threshold(score, thresholds, TIER_LABELS)
