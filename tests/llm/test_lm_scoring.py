"""Tests for the language model: exact unigram scores, normalized probabilities, and gains on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, records
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    random_words,
    split_lowercase_words,
    get_physical_plan,
    read_documents,
    with_conflicting_columns,
)
from tomescope.llm import queries
from tomescope.llm.arrays import word_hashes
from tomescope.llm.lm_scoring import (
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from tomescope.llm.maxent import (
    HeadVocabulary,
    ModelSettings,
    accumulate_gradients,
    log10_likelihood_ratios,
)

# Small enough that some words have no dedicated output, and some are also left out of the broadcast vocabulary.
SETTINGS = ModelSettings(width=6, rows=512, steps=4, head_bits=7)
WORDS = random_words(random.Random(16), 30)


def generate_markov_words(rng: random.Random, count: int) -> list[str]:
    """Generate words from a Markov chain in which each word has two possible successors."""
    return [WORDS[i % len(WORDS)] for i in np.cumsum(rng.choices([1, 7], k=count))]


TRAIN_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((n, " ".join(generate_markov_words(random.Random(n), 150))) for n in range(200)),
]


def reference_unigram_scores(train_documents, documents) -> list[dict]:
    counts = Counter(
        token
        for _, text in train_documents
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, tokens in [
            (doc_id, [*split_lowercase_words(text), None]) for doc_id, text in documents
        ]
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(create_documents_df(spark, TRAIN_DOCUMENTS)), SETTINGS
    )


def test_word_hashes_depend_on_all_bytes():
    words = [
        "x" * length + suffix
        for length in range(40)
        for suffix in ("a", "b", "\x00", "é")
    ]
    words += ["12345678abcdefgh", "abcdefgh12345678"]
    hashes, counts = word_hashes(
        pa.array(["", *words, " ".join(words).replace("x", "X")])
    )
    assert counts.tolist() == [0, *[1] * len(words), len(words)]
    assert (
        len(set(hashes)) == len(words)
        and (hashes[: len(words)] == hashes[len(words) :]).all()
    )


def test_unigram_scores_match_reference_for_edge_case_unseen_and_long_texts(
    spark, model
):
    documents = [
        *TRAIN_DOCUMENTS,
        (500, "never seen before"),
        (501, " ".join(WORDS * 10_000)),
    ]
    scored_rows = records(
        score_documents(
            with_conflicting_columns(create_documents_df(spark, documents)), model
        )
    )
    assert all(-math.inf < row.pop("score") < 0 for row in scored_rows)
    assert_same_rows(scored_rows, reference_unigram_scores(TRAIN_DOCUMENTS, documents))


def test_salts_words_skewed_only_in_scoring_input(spark, model):
    documents = [(n, " ".join([*WORDS, *["unseen"] * 15])) for n in range(300)]
    scored_df = score_documents(create_documents_df(spark, documents), model).drop(
        "score"
    )
    assert "_salt" in get_physical_plan(scored_df)
    assert_same_rows(
        records(scored_df), reference_unigram_scores(TRAIN_DOCUMENTS, documents)
    )


def test_learned_word_order_scores_higher_than_shuffled(spark, model):
    words = generate_markov_words(random.Random(1000), 1000)
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    ordered, shuffled = (
        score_documents(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < ordered.base_score < 0.7 * ordered.base_score < ordered.score
    )


def test_context_distinguishes_rare_words_with_default_settings():
    settings = ModelSettings()
    words = [f"w{rank}" for rank in range(12_000)]
    counts = np.arange(12_000, 0, -1)
    head = HeadVocabulary.build(
        word_hashes(pa.array(words))[0], counts, counts.sum() + len(words) + 1, settings
    )
    grad_sums = np.zeros((2, *settings.shape))
    texts = pa.array(["w0 w9000", "w1 w11000"] * 50)
    accumulate_gradients(
        grad_sums,
        texts,
        np.arange(len(texts)),
        head,
        np.zeros(settings.shape, np.float32),
        settings,
    )
    weights = np.clip(grad_sums[0], -1, 1).astype(np.float32)
    seen, swapped = log10_likelihood_ratios(
        *word_hashes(pa.array(["w0 w9000", "w0 w11000"])), head, weights, settings
    )
    assert seen > swapped + 0.5


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    save_language_model(model, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        save_language_model(model, str(tmp_path))
    loaded = load_language_model(spark, str(tmp_path))
    assert loaded.settings == SETTINGS and np.array_equal(loaded.weights, model.weights)
    docs = create_documents_df(
        spark, [*TRAIN_DOCUMENTS[:30], (500, "never seen before")]
    )
    assert_same_rows(
        records(score_documents(docs, loaded)), records(score_documents(docs, model))
    )


def test_next_token_probabilities_sum_to_one(model):
    context = word_hashes(pa.array([" ".join(WORDS[:3])]))[0]

    def log_ratio(tokens: np.ndarray) -> float:
        return log10_likelihood_ratios(
            tokens, np.array([len(tokens)]), model.head, model.weights, SETTINGS
        )[0]

    oov_entry = (12345, 0)
    unnormalized_probs = [
        (count + 1)
        * 10
        ** (
            log_ratio(np.append(context, np.int64(word).view(np.uint64)))
            - log_ratio(context)
        )
        for word, count in [*model.counts.collect(), oov_entry]
    ]
    assert sum(unnormalized_probs) == pytest.approx(
        model.n_tokens + model.n_words + 1, rel=1e-4
    )


def test_training_is_independent_of_partitioning_and_task_size(
    spark, model, many_partitions
):
    retrained = train_language_model(
        create_documents_df(spark, TRAIN_DOCUMENTS[::-1], partitions=5),
        replace(SETTINGS, tokens_per_task=1000),
    )
    assert np.abs(model.weights).max() > 0.5 and np.allclose(
        retrained.weights, model.weights, atol=1e-4
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    documents = read_documents(medium_dir)
    train_documents = [
        (doc_id, text)
        for doc_id, text in documents
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored_pdf = queries.language_model_scores(spark, medium_dir).toPandas()
    unigram_scores = scored_pdf[
        ["doc_id", "n_tokens", "n_known", "base_score"]
    ].to_dict("records")
    assert_same_rows(
        unigram_scores, reference_unigram_scores(train_documents, documents)
    )
    assert set(scored_pdf.doc_id[~scored_pdf.held_out]) == dict(train_documents).keys()
    assert set(scored_pdf.train_tokens) == {
        scored_pdf.n_tokens[~scored_pdf.held_out].sum()
    }
    assert (
        scored_pdf.score[scored_pdf.held_out].sum()
        > 0.98 * scored_pdf.base_score[scored_pdf.held_out].sum()
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_model = train_language_model(create_documents_df(spark, []), SETTINGS)
    assert score_documents(
        create_documents_df(spark, [(1, "a b")]), empty_model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(create_documents_df(spark, []), empty_model).isEmpty()
