"""Regex helpers for searching sellers' free text.

Patterns ignore ASCII case and match anywhere, even inside words. Their character classes are ASCII,
and a dot matches line breaks too.

Regex matching dominates the cost of building the fact table. Java's regex engine tries every
alternative at every position of a string, so these helpers add cheap prefilters to skip positions
and entire strings that cannot match.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from tomescope.functions.expressions import bind

_FLAGS = "(?is)"
_LOOKAHEAD_LENGTH = 4


def one_of(phrases: Sequence[str]) -> str:
    """Build a regex group that matches any of the literal phrases.

    The group starts with their common prefix or, if there is none, a lookahead on their leading characters.
    """
    prefix = commonprefix(list(phrases))
    alternatives = "|".join(
        re.escape(phrase.removeprefix(prefix)) for phrase in phrases
    )
    leading_chars = ["".join(sorted(set(characters))) for characters in zip(*phrases)][
        :_LOOKAHEAD_LENGTH
    ]
    lookahead = "".join(f"[{re.escape(characters)}]" for characters in leading_chars)
    return f"(?:{re.escape(prefix) or f'(?={lookahead})'}(?:{alternatives}))"


@dataclass(frozen=True)
class Pattern:
    """A regex with an optional prefilter. Set `needs` to punctuation that every match contains to skip text without it."""

    regex: str
    needs: str | None = None

    def found_in(self, text: Column) -> Column:
        """Return whether the pattern occurs in the text; false for null input."""
        return coalesce(self._candidate(text).rlike(_FLAGS + self.regex), lit(False))

    def number(self, text: Column, group: int = 1) -> Column:
        """Extract a capture group from the first match as a double; return null if there is no match."""
        captured = regexp_extract(self._candidate(text), _FLAGS + self.regex, group)
        return bind(captured, lambda digits: when(digits != "", digits)).cast("double")

    def _candidate(self, text: Column) -> Column:
        return when(text.contains(self.needs), text) if self.needs else text


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Return whether the text contains any of the literal phrases; false for null input."""
    return Pattern(one_of(phrases)).found_in(text)
