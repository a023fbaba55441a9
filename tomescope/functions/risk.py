"""Rules that score how likely a listing is to be an unofficial copy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from tomescope.functions.patterns import Pattern, contains_any, one_of

HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"

# Score for each rule, and the minimum total for a high-risk listing.
SUSPECT_WORDING_SCORE = 70
CHEAP_SET_SCORE = 30
CHEAP_BOOK_SCORE = 15
HIGH_RISK_SCORE = 50

# Prices below these thresholds are suspicious. Values are in the listing's own currency.
CHEAP_PRICE_PER_VOLUME = 5.0
CHEAP_PRICE = 10.0
WORN_CONDITIONS = ("acceptable", "used")

# Phrases used by sellers of unofficial copies.
SUSPECT_TITLE_PHRASES = (
    "reprint",
    "unbranded",
    "bootleg",
    "pdf",
    "ebook",
    "custom print",
    "reading edition",
)
SUSPECT_DESCRIPTION_PHRASES = (
    "reprint",
    "not original",
    "loose",
    "print on demand",
    "not an official",
    "not official",
    "not suitable",
    "fan translated",
    "fan-translated",
    "not from original",
    "reading edition",
)

# Match a negation at most four words before a risk keyword, e.g. 'not a cheap reprint'.
TITLE_NEGATIONS = ("not", "no", "never")
DESCRIPTION_NEGATIONS = ("not", "no", "never", "isn't", "isnt", "without")
_WITHIN_FOUR_WORDS = r"\s+(\w+\s+){0,4}"
TITLE_NEGATION_PATTERN = Pattern(
    one_of(TITLE_NEGATIONS) + _WITHIN_FOUR_WORDS + "(reprint|unofficial|bootleg)"
)
DESCRIPTION_NEGATION_PATTERN = Pattern(
    one_of(DESCRIPTION_NEGATIONS)
    + _WITHIN_FOUR_WORDS
    + "(reprint|unofficial|fan.?translated|bootleg)"
)


def text_risk_score(title: Column, description: Column, condition: Column) -> Column:
    """Score suspect wording or a missing condition, unless the seller denies it anywhere.

    A listing without a description scores 0, since a denial cannot be ruled out.
    """
    is_suspect = (
        condition.isNull()
        | contains_any(title, SUSPECT_TITLE_PHRASES)
        | contains_any(description, SUSPECT_DESCRIPTION_PHRASES)
    )
    is_negated = TITLE_NEGATION_PATTERN.found_in(
        title
    ) | DESCRIPTION_NEGATION_PATTERN.found_in(description)
    return when(
        description.isNotNull() & is_suspect & ~is_negated, SUSPECT_WORDING_SCORE
    ).otherwise(0)


def price_risk_score(
    price: Column, condition: Column, is_counted_set: Column, price_per_volume: Column
) -> Column:
    """Score a set with a low price per volume, or otherwise a low-priced book that is not in worn condition."""
    is_cheap_set = is_counted_set & (price_per_volume < CHEAP_PRICE_PER_VOLUME)
    is_cheap_book = (
        (price < CHEAP_PRICE)
        & condition.isNotNull()
        & ~contains_any(condition, WORN_CONDITIONS)
    )
    return (
        when(is_cheap_set, CHEAP_SET_SCORE)
        .when(is_cheap_book, CHEAP_BOOK_SCORE)
        .otherwise(0)
    )


def risk_category(total_score: Column) -> Column:
    return when(total_score >= HIGH_RISK_SCORE, HIGH_RISK).otherwise(LOW_RISK)


def risk_label(text_score: Column) -> Column:
    """The class that text classifiers learn: 1 for suspect wording, else 0."""
    return (text_score > 0).cast("int")
