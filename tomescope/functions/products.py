"""Product classification rules for novels, merchandise, special editions, side stories and lots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from tomescope.functions.expressions import case_when
from tomescope.functions.patterns import Pattern, contains_any, one_of
from tomescope.functions.volumes import VOLUME_WORDS

# Title phrases that indicate comics or merchandise. The leading spaces in " statue" and " scale" are intentional.
MERCHANDISE_PHRASES = (
    "manga",
    "figure",
    "tapestry",
    "artbook",
    "poster",
    "blanket",
    "acrylic",
    "t-shirt",
    "cosplay",
    "keychain",
    "sticker",
    "wall scroll",
    "phone case",
    "figurine",
    "diorama",
    "nendoroid",
    "figma",
    " statue",
    " scale",
    "prize",
    "bandai",
)

# Title phrases that indicate a special edition.
SPECIAL_EDITION_PHRASES = (
    "exclusive",
    "bonus",
    "special",
    "platinum",
    "collector",
    "booklet",
    "limited",
    "fanbook",
    "signed",
    "obi",
    "first print",
    "first edition",
    "royal",
    "1st print",
    "sign",
)

# Phrases in the 'Unit of Sale' aspect that indicate multiple books and a single book, respectively.
LOT_PHRASES = ("lot", "set", "bundle")
SINGLE_UNIT_PHRASES = ("single", "unit")

# Side stories are numbered between the main volumes, as in 'Vol. 4.5'.
DECIMAL = Pattern(r"\d\.\d")
SIDE_STORY_TITLE = Pattern(r"vol. \d+\.\d+", needs=".")
SIDE_STORY_TITLE_RANGE = Pattern(
    r"(?:vol\.?,?|vols\.?,?|volume|volumes)\s*\d+\s*-\s*\d+", needs="-"
)
SIDE_STORY_DESCRIPTION_RANGE = Pattern(
    rf"{one_of(VOLUME_WORDS)}\s*\d+\s*-\s*\d+", needs="-"
)


def is_novel(title: Column) -> Column:
    """Return whether the title is non-null and contains no comic or merchandise phrase."""
    return title.isNotNull() & ~contains_any(title, MERCHANDISE_PHRASES)


def exclusion_reason(title: Column) -> Column:
    """Return why a listing is excluded: 'null_title' or the first matching merchandise phrase; null for novels."""
    phrase_cases = [
        (contains_any(title, [phrase]), phrase) for phrase in MERCHANDISE_PHRASES
    ]
    return case_when([(title.isNull(), "null_title"), *phrase_cases])


def is_special_edition(title: Column) -> Column:
    return contains_any(title, SPECIAL_EDITION_PHRASES)


def set_includes_side_story(is_boxset: Column, description: Column) -> Column:
    """Return whether a listing covers multiple volumes and has a decimal number in its description."""
    return (
        is_boxset | SIDE_STORY_DESCRIPTION_RANGE.found_in(description)
    ) & DECIMAL.found_in(description)


def is_standalone_side_story(title: Column) -> Column:
    return SIDE_STORY_TITLE.found_in(title) & ~SIDE_STORY_TITLE_RANGE.found_in(title)


def suggests_lot(unit_of_sale: Column) -> Column:
    """Return true for a lot, false for a single unit, and null if the aspect matches neither."""
    is_lot = contains_any(unit_of_sale, LOT_PHRASES)
    return when(is_lot, True).when(
        contains_any(unit_of_sale, SINGLE_UNIT_PHRASES), False
    )
