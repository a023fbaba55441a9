"""NumPy kernels for the hashed maximum-entropy language model, applied to one batch of texts at a time.

P(word | history) = P(class | history) * P(word | class, history). Each factor is a softmax whose logits are the unigram
log-probabilities plus one hashed row of weights per feature template (Goodman 2001; Mikolov et al. 2011). Frequent
words are assigned to classes in frequency order. All other words, including out-of-vocabulary ones, form the last class
and split its probability in proportion to their unigram probabilities. The model is therefore normalized over the same
vocabulary as the unigram model, and reduces to it when all weights are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tomescope.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    segment_offsets,
    word_hashes,
)

_START, _END = np.uint64(1), np.uint64(2)
_DRAW_BITS = 14
_TOKENS_PER_SOFTMAX = 1024


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    `templates` defines each feature by the distances to its context words. The defaults are bigram, trigram, and
    skip-grams that skip one and two words.

    There are `width` classes of `width` words, and `rows` hashed rows of weights per template and factor. Training runs
    one epoch in `steps` updates, draws `negatives` negative samples per token, and regularizes the weights with prior
    precision `l2`. `head_bits` limits the size of the broadcast vocabulary, and `tokens_per_task` sets the task size.

    `rows * width` is limited by memory: a training task holds 20 bytes per weight and shuffles up to 8. The defaults
    give 2^23 weights (160 MiB in memory, 64 MiB shuffled) and dedicated outputs for 16,256 words.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 128
    rows: int = 1 << 13
    steps: int = 8
    negatives: int = 2
    l2: float = 4.0
    head_bits: int = 20
    tokens_per_task: int = 4_000_000

    @property
    def shape(self) -> tuple[int, int, int, int]:
        """Shape of the weight array: (factor, template, row, outcome)."""
        return 2, len(self.templates), self.rows, self.width


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, with an end token after each text, and the token count per text."""
    words, n_words = word_hashes(texts)
    return np.insert(words, np.cumsum(n_words), _END), n_words + 1


@dataclass(frozen=True)
class HeadVocabulary:
    """A hash table of the most frequent word per slot, with its count and output index, plus the unigram priors.

    Row c of `log_priors` is the distribution over the words in class c; the last row is the distribution over classes.
    """

    words: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    log_priors: np.ndarray
    draws: np.ndarray

    @classmethod
    def build(
        cls,
        words: np.ndarray,
        counts: np.ndarray,
        total_mass: int,
        settings: ModelSettings,
    ) -> HeadVocabulary:
        """Build the vocabulary from at most one word per slot. Each word has probability `(count + 1) / total_mass`."""
        width = settings.width
        n_slots = 1 << settings.head_bits
        slots = words & np.uint64(n_slots - 1)
        n_outputs = (width - 1) * width
        top_indices = np.lexsort((words, -counts))[:n_outputs]
        table_words = np.zeros(n_slots, np.uint64)
        table_counts = np.zeros(n_slots, np.int64)
        table_words[slots], table_counts[slots] = words, counts
        outputs = np.full(n_slots, n_outputs, np.int32)
        outputs[slots[top_indices]] = np.arange(len(top_indices))

        mass = np.zeros((width, width))
        mass.flat[: len(top_indices)] = counts[top_indices] + 1
        mass[-1] = np.append(mass[:-1].sum(axis=1), total_mass - mass.sum())
        priors = mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)
        quantiles = (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
        inverse_cdf = np.array(
            [np.searchsorted(cdf[:-1], quantiles) for cdf in np.cumsum(priors, axis=1)],
            np.int16,
        )
        return cls(
            table_words,
            table_counts,
            outputs,
            np.log(np.maximum(priors, 1e-30), dtype=np.float32),
            inverse_cdf,
        )

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's hash slot and whether the token matches the word stored there."""
        slots = (tokens & np.uint64(len(self.words) - 1)).view(np.int64)
        return slots, self.words[slots] == tokens


@dataclass(frozen=True)
class _SoftmaxFactor:
    """Inputs to one softmax factor: token indices (`at`) with their prior rows, target outcomes and feature rows."""

    at: np.ndarray
    priors: np.ndarray
    outcomes: np.ndarray
    rows: list[np.ndarray]


def _iter_softmax_factors(
    tokens: np.ndarray,
    lengths: np.ndarray,
    head: HeadVocabulary,
    settings: ModelSettings,
) -> Iterator[_SoftmaxFactor]:
    positions = concat_ranges(0, lengths)
    distances = {distance for template in settings.templates for distance in template}
    context = {
        distance: np.where(positions < distance, _START, np.roll(tokens, distance))
        for distance in distances
    }
    features = []
    for template in settings.templates:
        feature = np.zeros(len(tokens), np.uint64)
        for distance in template:
            feature = (feature + context[distance]) * GOLDEN_RATIO_64
        features.append(feature)

    def hash_to_row(feature: np.ndarray) -> np.ndarray:
        return (
            (feature >> np.uint64(32)) * np.uint64(settings.rows) >> np.uint64(32)
        ).view(np.int64)

    last_class = settings.width - 1
    slots, found = head.look_up(tokens)
    outputs = np.where(found, head.outputs[slots], last_class * settings.width).astype(
        np.int64
    )
    classes = outputs // settings.width
    yield _SoftmaxFactor(
        np.arange(len(tokens)),
        np.full(len(tokens), last_class),
        classes,
        [hash_to_row(f) for f in features],
    )
    indices = np.flatnonzero(classes != last_class)
    salt = classes[indices].view(np.uint64) * GOLDEN_RATIO_64
    yield _SoftmaxFactor(
        indices,
        classes[indices],
        outputs[indices] % settings.width,
        [hash_to_row(f[indices] + salt) for f in features],
    )


def log10_likelihood_ratios(
    tokens: np.ndarray,
    lengths: np.ndarray,
    head: HeadVocabulary,
    weights: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Return each text's log10 likelihood ratio of this model to the unigram model, using the full softmax."""
    log_ratios = np.zeros(len(tokens))
    ones = np.ones(settings.width, np.float32)
    for tables, factor in zip(
        weights, _iter_softmax_factors(tokens, lengths, head, settings)
    ):
        target_probs = np.empty(len(factor.at), np.float32)
        for start in range(0, len(factor.at), _TOKENS_PER_SOFTMAX):
            chunk = slice(start, start + _TOKENS_PER_SOFTMAX)
            logits = head.log_priors.take(factor.priors[chunk], axis=0)
            for table, rows in zip(tables, factor.rows):
                logits += table.take(rows[chunk], axis=0)
            exp_logits = np.exp(logits, out=logits)
            target_probs[chunk] = exp_logits[
                np.arange(len(exp_logits)), factor.outcomes[chunk]
            ] / (exp_logits @ ones)
        log_ratios[factor.at] += (
            np.log(target_probs) - head.log_priors[factor.priors, factor.outcomes]
        )
    return np.add.reduceat(log_ratios, segment_offsets(lengths)) / np.log(10)


def accumulate_gradients(
    sums: np.ndarray,
    texts: pa.Array,
    seeds: np.ndarray,
    head: HeadVocabulary,
    weights: np.ndarray,
    settings: ModelSettings,
) -> None:
    """Add the gradient of the sampled softmax log-likelihood to `sums[0]`, and its curvature to `sums[1]`.

    Negative samples are drawn from the unigram priors using a hash of the text's seed and the token's position, so the
    sums do not depend on how texts are batched.
    """
    tokens, lengths = tokenize(texts)
    token_seeds = (
        np.repeat(seeds.view(np.uint64), lengths)
        + concat_ranges(0, lengths).view(np.uint64) * GOLDEN_RATIO_64
    )
    for factor_idx, factor in enumerate(
        _iter_softmax_factors(tokens, lengths, head, settings)
    ):
        sample_ids = np.arange(settings.negatives, dtype=np.uint64)[
            :, None
        ] + np.uint64(factor_idx * settings.negatives)
        quantiles = (
            mix64(token_seeds[factor.at] + sample_ids) >> np.uint64(64 - _DRAW_BITS)
        ).view(np.int64)
        outcomes = np.vstack(
            [
                factor.outcomes,
                head.draws.take((factor.priors << _DRAW_BITS) + quantiles),
            ]
        )
        weight_indices = [rows * settings.width + outcomes for rows in factor.rows]
        exp_logits = np.exp(
            sum(
                table.take(indices)
                for table, indices in zip(weights[factor_idx], weight_indices)
            )
        )
        probs = (exp_logits / exp_logits.sum(axis=0)).astype(np.float64)
        gradient, curvature = -probs, probs * (1 - probs)
        gradient[0] += 1
        for template_idx, indices in enumerate(weight_indices):
            for total, terms in zip(
                sums[:, factor_idx, template_idx], (gradient, curvature)
            ):
                np.add.at(total.reshape(-1), indices.ravel(), terms.ravel())
