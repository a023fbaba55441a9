"""Quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tomescope.functions.expressions import bind
from tomescope.llm.columns import pack_columns, unpack_columns, text_or_empty
from tomescope.llm.stop_words import STOP_WORDS


@dataclass(frozen=True)
class Rule:
    """Bounds, both inclusive, on one of the `COUNTS`; with `per`, on how many there are per 100 of another."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self, counts: Column) -> Column:
        """Compares products instead of quotients, so ties are exact and 0 of 0 breaks no rule."""
        amount, unit = (
            (counts[self.count] * 100, counts[self.per])
            if self.per
            else (counts[self.count], lit(1))
        )
        too_low = lit(False) if self.low is None else amount < unit * self.low
        too_high = lit(False) if self.high is None else amount > unit * self.high
        return too_low | too_high


# After Rae et al. 2021, "Scaling Language Models", appendix A, with bounds wide enough for four languages.
RULES = (
    Rule("length", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=50),
    Rule("word_length", "word_chars", per="n_words", low=250, high=1500),
    Rule("symbols", "n_symbols", per="n_words", high=10),
    Rule("digits", "n_digits", per="word_chars", high=30),
    Rule("capitals", "n_capitals", per="word_chars", high=50),
    Rule("stop_words", "n_stop_words", per="n_words", low=2),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", high=50),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=90),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=30),
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_digits",
    "n_capitals",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_WINDOW = 3


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Every row with its `COUNTS`, the names of its `broken_rules`, and `kept` if there are none.

    Words are runs of anything but ASCII white space. Lines end at line feeds and count if they hold a word. Stop words
    count in lower case or capitalised. `n_repeat_words` are the words in three-word windows that occur more than once.

    A null or empty text has 0 of everything. Long texts are measured whole, in n log n time. Each row is judged by its
    text alone, so ids and repeated rows make no difference. The results replace input columns of the same name. No
    rows give no rows.
    """
    verdict = col("verdict")
    results = {name: verdict["counts"][name] for name in COUNTS}
    results |= {
        "broken_rules": verdict["broken_rules"],
        "kept": size(verdict["broken_rules"]) == 0,
    }
    judged = docs.select(
        pack_columns(docs.columns),
        _build_quality_assessment(rules, stop_words).alias("verdict"),
    )
    return judged.select(unpack_columns(docs.columns, results))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns unchanged."""
    return docs.filter(
        bind(
            _build_quality_assessment(rules, stop_words),
            lambda verdict: size(verdict["broken_rules"]) == 0,
        )
    )


def _build_quality_assessment(
    rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    def judge(counts: Column) -> Column:
        names = array(*[when(rule.broken(counts), rule.name) for rule in rules]).cast(
            "array<string>"
        )
        return struct(
            counts.alias("counts"), array_compact(names).alias("broken_rules")
        )

    text = text_or_empty()
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = struct(words.alias("words"), lines.alias("lines"))
    return bind(
        bind(
            parts,
            lambda part: _compute_text_counts(
                text, part["words"], part["lines"], stop_words
            ),
        ),
        judge,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    spellings = [*stop_words, *(word.capitalize() for word in stop_words)]
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > _WINDOW, _count_repeated_ngram_words(words)
        ).otherwise(0),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•]"))),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*[counts[name].cast("long").alias(name) for name in COUNTS])


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorts the windows as numbers, a hash above the position, and compares as text only those whose hash repeats."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_WINDOW)]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW)
    numbers = transform(
        starts, lambda start: shiftleft(xxhash64(*window(start)), 32).bitwiseOR(start)
    )
    suspects = _filter_duplicate_keys(numbers, lambda number: shiftright(number, 32))
    repeated = _filter_duplicate_keys(
        transform(suspects, spelled), lambda entry: entry["phrase"]
    )
    covered = transform(
        repeated, lambda entry: sequence(entry["start"], entry["start"] + (_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Items must sort by their key first."""

    def twinned(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return bind(sort_array(items), twinned)
