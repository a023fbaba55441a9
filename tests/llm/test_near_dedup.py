"""Tests for near-duplicate components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    create_documents_df,
    random_words,
    split_lowercase_words,
    read_documents,
    with_conflicting_columns,
)
from tomescope.llm import columns, queries
from tomescope.llm.components import connected_components
from tomescope.llm.minhash import SetIndex, shingle_sets, compute_signatures
from tomescope.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tomescope.sources.literals import create_literal_df


def reference_shingles(text: str | None) -> set:
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(documents) -> Counter:
    sets = [reference_shingles(text) for _, text in documents]
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        n_shared = len(sets[a] & sets[b])
        if (
            n_shared
            and labels[a] != labels[b]
            and 100 * n_shared >= 75 * (len(sets[a]) + len(sets[b]) - n_shared)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    rows = []
    for (doc_id, _), shingles, label in zip(documents, sets, labels):
        min_id = min(
            (
                n
                for (n, _), other in zip(documents, labels)
                if other == label and n is not None
            ),
            default=None,
        )
        rows.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return Counter(rows)


def make_near_duplicate_documents() -> list:
    """Build near-threshold edits, sliding windows, shared-prefix texts, a pair at the threshold, and long texts."""
    rng = random.Random(4)
    original, chain, prefix, borderline, long = (
        random_words(rng, n) for n in (90, 200, 70, 12, 60_000)
    )
    texts = [
        original,
        borderline,
        borderline[:10],
        borderline[3:],
        long,
        long[:45_000] + random_words(rng, 15_000),
        long[1000:],
    ]
    for _ in range(50):
        edited = list(original)
        for i in rng.sample(range(0, 90, 9), rng.randint(1, 5)):
            edited[i] = rng.choice(["this", "that"])
        texts.append(edited)
    texts += [chain[i : i + 80] for i in range(0, 120, 9)]
    texts += [prefix + random_words(rng, rng.randint(8, 40)) for _ in range(25)]
    texts += [original] * 30
    rng.shuffle(texts)
    return [*EDGE_CASE_DOCUMENTS, *enumerate(map(" ".join, texts))]


@pytest.mark.parametrize(
    "block_shingles", [1 << 18, 2000], ids=["whole stars", "stars in many blocks"]
)
def test_components_match_brute_force(spark, block_shingles):
    documents = make_near_duplicate_documents()
    marked_df = mark_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, documents)),
        MinHashSettings(block_shingles=block_shingles),
    )
    assert row_multiset(marked_df) == brute_force_near_dedup(documents)


def test_large_cluster_matches_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(columns, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(18)
    text, other_text = (" ".join(random_words(rng, 60)) for _ in range(2))
    documents = list(
        enumerate(
            [
                *(f"{text} {word}" for word in random_words(rng, 300)),
                *[other_text] * 200,
                "alone",
            ]
        )
    )
    marked_df = mark_near_duplicates(
        create_documents_df(spark, documents), MinHashSettings(block_shingles=600)
    )
    assert row_multiset(marked_df) == brute_force_near_dedup(documents)


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    assert row_multiset(
        queries.near_copies(spark, small_dir)
    ) == brute_force_near_dedup(read_documents(small_dir))


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(5), 60))
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                (2, text),
                (2, text),
                (2, text + " end"),
                (3, "start " + text),
            ],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    rows = row_multiset(deduped_df)
    assert deduped_df.columns == docs.columns and rows <= row_multiset(docs)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        [-1, -2, -3, None, None, -4, -5, 2**62 + 1, 2]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("n_words", [4, 40, 4000])
def test_densified_signatures_give_unbiased_jaccard_estimate(n_words):
    rng, estimates = random.Random(n_words), []
    for _ in range(60):
        words = random_words(rng, n_words)
        texts = pa.array([" ".join(words), " ".join(words[: n_words * 3 // 4]), ""])
        full_sig, prefix_sig, empty_sig = compute_signatures(
            *shingle_sets(texts, 1), 200
        )
        assert full_sig.all() and not empty_sig.any()
        assert (
            compute_signatures(*shingle_sets(texts[1:2], 1), 200) == prefix_sig
        ).all()
        estimates.append((full_sig == prefix_sig).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.02) and np.std(estimates) < 0.06
    )


def test_set_index_uses_exact_jaccard_similarity():
    rng = random.Random(6)
    sets = [set(rng.sample(range(12), rng.randint(6, 12))) for _ in range(40)]
    index = SetIndex(
        np.array([n for members in sets for n in members]),
        np.array(list(map(len, sets))),
    )
    for i, query in enumerate(sets):
        assert index.similar_to(i, 75).tolist() == [
            4 * len(query & other) >= 3 * len(query | other) for other in sets
        ]


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(99)]
        + [(999, n) for n in range(200, 400)]
        + [(500, 500)]
    )
    components = connected_components(
        create_literal_df(spark, edges, "left long, right long")
    ).toPandas()
    groups = {
        frozenset(group.node)
        for label, group in components.groupby("component")
        if label in set(group.node)
    }
    assert groups == {frozenset(range(100)), frozenset([999, *range(200, 400)])}
