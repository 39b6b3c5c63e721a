"""Analyst-facing scoring output: predictions, risk bands and reason codes."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_number,
    format_string,
    lit,
    replace,
    when,
)

from cardsieve.functions.numeric import finite_or_null

# Used when the threshold cannot be tuned because the validation set is missing a class.
FALLBACK_THRESHOLD = 0.5
MEDIUM_RISK_RATIO = 0.4

# Thresholds for the reason code rules, and the categories with the highest fraud rates.
HIGH_AMOUNT = 500
LONG_DISTANCE_KM = 500
MIN_ROUND_AMOUNT = 100
YOUNG_AGE_THRESHOLD = 25
LOW_SCORE_THRESHOLD = 0.2
RISKY_CATEGORIES = ("shopping_net", "misc_net", "grocery_pos")


def decision_columns(probability: Column, threshold: Column) -> list[Column]:
    """Build probability, threshold, prediction, review flag and risk band columns, comparing before rounding."""
    is_flagged = probability >= threshold
    risk_band = when(is_flagged, "high").when(
        probability >= threshold * MEDIUM_RISK_RATIO, "medium"
    )
    return [
        F.round(probability, 6).alias("fraud_probability"),
        threshold.alias("threshold"),
        when(is_flagged, "fraud").otherwise("legitimate").alias("prediction"),
        is_flagged.alias("flagged_for_review"),
        risk_band.otherwise("low").alias("risk_band"),
    ]


def reasons(probability: Column) -> Column:
    """Return comma-separated reason codes in a fixed order. Requires the row-level feature columns.

    The rules reflect known risk factors; they do not explain the model's prediction.
    """
    return concat_ws(",", *_reason_columns(probability, lit))


def format_reasons(probability: Column, separator: str = " ") -> Column:
    """Format the reason codes as human-readable messages that include the row's values."""
    messages = {
        "night": lit("It was made at night, between 22:00 and 04:00."),
        "high_amount": format_string(
            "The amount of $%s is unusually high.", _format_number("amt", 2)
        ),
        "far_from_merchant": format_string(
            "The merchant is %s km from home.", _format_number("distance_km", 0)
        ),
        "round_amount": lit("The amount is a round number of dollars."),
        "under_25": lit("The cardholder is younger than 25."),
        "risky_category": format_string(
            "Fraud is especially common in the category %s.", "category"
        ),
        "no_single_factor": lit("No single factor stands out."),
        "nothing_unusual": lit("The score is low."),
    }
    return concat_ws(separator, *_reason_columns(probability, messages.get))


def _format_number(name: str, decimals: int) -> Column:
    return replace(format_number(name, decimals), lit(","))


def _reason_columns(
    probability: Column, format_reason: Callable[[str], Column]
) -> list[Column]:
    """Build the reason columns, null where they do not apply. Low scores report only the first matching rule."""
    amount = finite_or_null(col("amt"))
    rules = {
        "night": col("is_night") == 1,
        "high_amount": amount > HIGH_AMOUNT,
        "far_from_merchant": col("distance_km") > LONG_DISTANCE_KM,
        "round_amount": (col("amt_is_round") == 1) & (amount >= MIN_ROUND_AMOUNT),
        "under_25": col("age") < YOUNG_AGE_THRESHOLD,
        "risky_category": col("category").isin(*RISKY_CATEGORIES),
    }
    rule_reasons = [
        when(condition, format_reason(code)) for code, condition in rules.items()
    ]
    first_reason = coalesce(*rule_reasons)
    is_low_score = probability < LOW_SCORE_THRESHOLD
    return [
        when(is_low_score, format_reason("nothing_unusual")),
        when(is_low_score, first_reason),
        *[when(~is_low_score, reason) for reason in rule_reasons],
        when(first_reason.isNull(), format_reason("no_single_factor")),
    ]
