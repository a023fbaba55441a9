"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import inline, length

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    create_documents_df,
    read_documents,
    with_conflicting_columns,
)
from tomescope.llm import queries
from tomescope.llm.pii import BootstrapSettings, detect_pii, redact_pii
from tomescope.sources.literals import create_literal_df


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text: str | None) -> tuple:
    return tuple(
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_seed_spans_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(7)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "x",
        "📦",
        "\n",
        "1",
        "0255.",
        "256.",
        "1.2",
        "10.0.0.1",
    ]
    fragments += [
        "4111 1111-1111 1111",
        "4222222222222",
        "+1 (555) 010-0199",
        "00000000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 100_000 + "x 1.2.3.4",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts),
        (None, "a@b.c"),
        (None, "a@b.c"),
    ]
    detections = detect_pii(
        with_conflicting_columns(create_documents_df(spark, documents)),
        BootstrapSettings(iterations=0),
    ).collect()
    assert Counter(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in detections
    ) == Counter((doc_id, reference_seed_spans(text)) for doc_id, text in documents)


def test_query_returns_seed_span_counts_and_digests(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for doc_id, text in read_documents(medium_dir):
        seed_spans = reference_seed_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in seed_spans)
        counts = [
            sum(span[0] == pii_type for span in seed_spans)
            for pii_type in REFERENCE_RULES
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans.startswith(serialized_spans)


def test_bootstrapping_learns_patterns_from_seeds_and_finds_new_identifiers(spark):
    handles = [f"moon_{n}" for n in range(12)]
    texts = [f"Reach me: reader{n}@example.com" for n in range(80)]
    texts += [
        f"{context} {handle}"
        for handle in handles
        for context in ("reach me", "forum alias")
    ]
    texts += [
        "forum alias star_99",
        "see version 10.0.0.1",
        *(f"see version v1.2.{n}" for n in range(20)),
    ]
    texts += [*(f"of the reader{n}@example.com" for n in range(30)), "of the 1990s"]
    texts += [*["write a@b.c"] * 30, "write 2024x"]
    docs = create_documents_df(spark, enumerate(texts))

    def detect_identifiers(iterations: int) -> set[str]:
        detections_df = detect_pii(docs, BootstrapSettings(iterations, min_score=0.6))
        spans_df = detections_df.select("doc_id", inline("spans"))
        return {
            texts[doc_id][start:end]
            for doc_id, pii_type, start, end in spans_df.collect()
            if pii_type == "identifier"
        }

    assert detect_identifiers(1) == set(handles)
    assert detect_identifiers(3) == {*handles, "star_99"}


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "\ufeff📦 a@b.c\ufeff and 10.0.0.1.": "\ufeff📦 [EMAIL]\ufeff and [IP].",
        "x@10.0.0.1 +4222222222222": "[EMAIL] [PHONE]",
        "known to us as moon_7!": "known to us as [IDENTIFIER]!",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
        "a" * 300_000 + "@ 7": "a" * 300_000 + "@ 7",
    }

    def create_df(texts):
        documents = [
            *EDGE_CASE_DOCUMENTS,
            *enumerate(texts),
            *[(None, next(iter(texts)))] * 2,
        ]
        return with_conflicting_columns(
            create_documents_df(spark, documents)
        ).withColumn("n_chars", length("text").cast("long"))

    redacted_df = redact_pii(
        create_df(cases), known=create_literal_df(spark, [("moon_7",)], "value string")
    )
    assert redacted_df.dtypes == create_df(cases).dtypes and row_multiset(
        redacted_df
    ) == row_multiset(create_df(cases.values()))


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(create_documents_df(spark, [])).isEmpty()
