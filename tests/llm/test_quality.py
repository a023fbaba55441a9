"""Test quality counts against a Python reference, and quality rules on synthetic clean and low-quality texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    create_documents_df,
    random_words,
    get_physical_plan,
    generate_clean_text,
    read_documents,
    with_conflicting_columns,
    split_words,
)
from tomescope.llm import queries
from tomescope.llm.quality import COUNTS, Rule, assess_quality, drop_low_quality


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "A", "#<", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    # The longest text has enough trigrams to cause hash collisions.
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_clean_text(rng, 250_000),
        "x " * 100_000,
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    actual = row_multiset(
        assess_quality(create_documents_df(spark, documents)), "doc_id", *COUNTS[:5]
    )
    assert actual == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in documents
    )


def test_quality_verdicts_match_reference_and_keep_most_documents(spark, small_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, small_dir).collect()
    }
    for doc_id, text in read_documents(small_dir):
        counts = reference_counts(text)
        should_fail = counts[0] < 50 or 2 * counts[4] > counts[0]
        assert rows_by_id[doc_id][1:7] == (*counts, should_fail) and not (
            should_fail and rows_by_id[doc_id].kept
        )
    assert sum(row.kept for row in rows_by_id.values()) > 0.7 * len(rows_by_id)


def test_each_rule_rejects_text_that_violates_it(spark):
    rng = random.Random(2)
    lines = [generate_clean_text(rng, 10) for _ in range(10)]
    clean_text = "\n".join(lines)
    texts_by_rule = {
        "": clean_text,
        "length": generate_clean_text(rng, 49),
        "repeated_phrases": " ".join(lines * 2),
        "word_length": clean_text + " " + "x" * 2000,
        "symbols": clean_text + "#" * 11,
        "digits": clean_text + "7" * 400,
        "capitals": clean_text + "X" * 700,
        "stop_words": " ".join(word + "q" for word in random_words(rng, 60)),
        "duplicate_lines": " ".join(lines) + "\nagain" * 5,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... \r" for line in lines),
    }
    results = (
        assess_quality(create_documents_df(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.broken_rules), row.kept) for row in results] == [
        (name, not name) for name in texts_by_rule
    ]


def test_rule_bounds_are_inclusive(spark):
    docs_df = create_documents_df(
        spark, enumerate(["a# b c d", "a# b# c d", "a# b# c# d", "a b c d"])
    )
    rules = [Rule("symbols", "n_symbols", per="n_words", low=25, high=50)]
    assert row_multiset(drop_low_quality(docs_df, rules), "doc_id") == {
        (0,): 1,
        (1,): 1,
    }


def test_handles_conflicting_columns_duplicate_rows_and_empty_input(spark):
    text = generate_clean_text(random.Random(3), 50)
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, (2, text), (2, text), (None, text)]
        )
    )
    assert row_multiset(drop_low_quality(docs_df)) == row_multiset(
        docs_df.filter(docs_df.text == text)
    )
    assert row_multiset(
        assess_quality(docs_df).filter("kept"), "n_words", "verdict"
    ) == {(50, "mine"): 2, (50, None): 1}
    assert assess_quality(create_documents_df(spark, [])).isEmpty()


def test_texts_are_split_once_in_the_jvm_without_a_shuffle(spark, small_dir):
    docs_df = queries.read_documents(spark, small_dir)
    for plan in (
        get_physical_plan(queries.quality_verdicts(spark, small_dir)),
        get_physical_plan(drop_low_quality(docs_df)),
    ):
        operators = plan.partition("FileScan")[0]
        assert operators.count(r"\S+") == 1 and not re.search(
            "Exchange|Python|Arrow|Generate", operators
        )
