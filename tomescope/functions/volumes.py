"""Extract volume numbers and ranges from aspects, titles and descriptions."""

from __future__ import annotations

from pyspark.sql import Column

from tomescope.functions.patterns import Pattern, contains_any, one_of

# Keywords that precede a volume number. Titles may also use part numbers.
VOLUME_WORDS = ("vol", "vol.", "vols", "vols.", "volume", "volumes")
PART_WORDS = ("part", "parts")
WHOLE_SET_PHRASES = ("complete set", "full set")

_VOLUME = one_of(VOLUME_WORDS)
_VOLUME_OR_PART = one_of(VOLUME_WORDS + PART_WORDS)
_NUMBER = r"(\d+(?:\.\d+)?)"
# Exclude ordinals: in '6-1ST' the second number is a printing, not a volume.
_NOT_ORDINAL = r"(?!\s*(?:st|nd|rd|th))"


def _single_volume_pattern(prefix: str) -> Pattern:
    return Pattern(rf"{prefix}\s*{_NUMBER}")


def _volume_range_pattern(prefix: str) -> Pattern:
    return Pattern(rf"{prefix}\s*(\d+)\s*-\s*+{prefix}?\s*(\d+)", needs="-")


ISSUE_RANGE = Pattern(
    rf"^\s*(?:vol\.?\s*)?{_NUMBER}\s*(?:-|to)\s*{_NUMBER}{_NOT_ORDINAL}"
)
ISSUE_SINGLE = Pattern(rf"^\s*{_NUMBER}\s*\z")
BOOK_TITLE_VOLUME = _single_volume_pattern(r"vol\.?")
TITLE_VOLUME = _single_volume_pattern(_VOLUME_OR_PART)
TITLE_RANGE = _volume_range_pattern(_VOLUME_OR_PART)
# Match at most two digits so that a stock number like '#5550123' is not parsed as a volume.
TITLE_HASH_VOLUME = Pattern(
    rf"#\s*(\d{{1,2}})(?:\.\d+)?(?!\w){_NOT_ORDINAL}", needs="#"
)
VOLUME = _single_volume_pattern(_VOLUME)
VOLUME_RANGE = _volume_range_pattern(_VOLUME)
# Two numbers are enough to detect a list. Matching a long list in full would overflow the regex engine's stack.
VOLUME_LIST = Pattern(rf"{_VOLUME}\s*\d+\s*,\s*\d", needs=",")
DIGIT = Pattern(r"\d")


def is_boxset(title: Column) -> Column:
    """Check whether the title indicates multiple volumes: a range, a list like 'Vol. 1, 2, 5', or a complete set."""
    return (
        VOLUME_RANGE.found_in(title)
        | VOLUME_LIST.found_in(title)
        | contains_any(title, WHOLE_SET_PHRASES)
    )


def aspect_volumes(issue_number: Column, book_title: Column) -> dict[str, Column]:
    """Extract volumes from the structured aspects, the most reliable source (tiers 1 and 2)."""
    return {
        "tier1_issue_range_start": ISSUE_RANGE.number(issue_number, 1),
        "tier1_issue_range_end": ISSUE_RANGE.number(issue_number, 2),
        "tier1b_issue_single_volume": ISSUE_SINGLE.number(issue_number),
        "tier2_book_title_volume": BOOK_TITLE_VOLUME.number(book_title),
    }


def title_volumes(title: Column) -> dict[str, Column]:
    """Extract volumes from the title (tier 3)."""
    return {
        "tier3_title_volume": TITLE_VOLUME.number(title),
        "tier3_title_hash_volume": TITLE_HASH_VOLUME.number(title),
        "tier3_title_range_start": TITLE_RANGE.number(title, 1),
        "tier3_title_range_end": TITLE_RANGE.number(title, 2),
    }


def description_volumes(description: Column) -> dict[str, Column]:
    """Extract volumes from anywhere in the description (tier 4)."""
    return {
        "tier4_desc_volume": VOLUME.number(description),
        "tier4_desc_range_start": VOLUME_RANGE.number(description, 1),
        "tier4_desc_range_end": VOLUME_RANGE.number(description, 2),
    }
