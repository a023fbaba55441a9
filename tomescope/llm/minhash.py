"""Per-batch kernels for near-duplicate detection: shingling, MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tomescope.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    run_start_mask,
    segment_offsets,
    word_hashes,
)

_PROBE_BATCH_SIZE = 1 << 20


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, along with the size of each set."""
    words, n_words = word_hashes(texts)
    offsets = segment_offsets(n_words + shingle_size)
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[concat_ranges(offsets, n_words)] = words
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[i : i + len(rolling_hashes)]

    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    shingles = mix64(rolling_hashes[concat_ranges(offsets, counts)])
    for start, count in zip(segment_offsets(counts).tolist(), counts.tolist()):
        shingles[start : start + count].sort()
    set_ids = np.repeat(np.arange(len(texts)), counts)
    distinct_mask = run_start_mask(shingles) | run_start_mask(set_ids)
    return shingles[distinct_mask], np.bincount(
        set_ids[distinct_mask], minlength=len(texts)
    )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute `n_bins` MinHash values per sorted set using one-permutation hashing (Li, Owen and Zhang 2012).

    An empty bin copies the first filled bin in its own probe sequence, which is the same for all sets
    (Shrivastava 2017, "Optimal Densification for Fast and Accurate Minwise Hashing"). Empty sets get zeros.
    """
    slots = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + _bin_index(
        shingles, n_bins
    )
    is_bin_min = run_start_mask(slots)
    signatures = np.zeros(len(sizes) * n_bins, np.uint64)
    filled = np.zeros(len(sizes) * n_bins, bool)
    signatures[slots[is_bin_min]], filled[slots[is_bin_min]] = (
        shingles[is_bin_min],
        True,
    )

    empty_slots = np.flatnonzero(~filled & np.repeat(sizes > 0, n_bins))
    n_attempts = 0
    while len(empty_slots):
        attempts = np.arange(
            n_attempts,
            n_attempts + min(n_attempts + 1, _PROBE_BATCH_SIZE // len(empty_slots) + 1),
            dtype=np.uint64,
        )
        bin_ids = (empty_slots % n_bins)[:, None]
        probes = (
            empty_slots[:, None]
            - bin_ids
            + _bin_index(
                mix64((bin_ids.view(np.uint64) + 1) * GOLDEN_RATIO_64 + attempts),
                n_bins,
            )
        )
        source_slots = probes[
            np.arange(len(empty_slots)), filled[probes].argmax(axis=1)
        ]
        found = filled[source_slots]
        signatures[empty_slots[found]] = signatures[source_slots[found]]
        empty_slots = empty_slots[~found]
        n_attempts = n_attempts + len(attempts)
    return signatures.reshape(len(sizes), n_bins)


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).view(
        np.int64
    )


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band. Equal values in different bands produce different keys."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


class SetIndex:
    """An inverted index for exact Jaccard comparison of one set against all sets in its block.

    Only each set's differences from the block's majority set are indexed, which preserves pairwise symmetric
    differences. Shingles that most sets share, as with near duplicates or a common passage, add no comparison cost.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        _, terms, doc_freq = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        majority_mask = 2 * doc_freq > len(sizes)
        in_majority = majority_mask[terms]
        is_missing = np.ones((len(sizes), majority_mask.sum()), bool)
        is_missing[
            set_ids[in_majority], segment_offsets(majority_mask)[terms[in_majority]]
        ] = False
        missing_set_ids, missing_term_indices = np.nonzero(is_missing)
        set_ids = np.append(set_ids[~in_majority], missing_set_ids)
        terms = np.append(
            terms[~in_majority], np.flatnonzero(majority_mask)[missing_term_indices]
        )

        self.sizes = sizes
        self.departures = np.bincount(set_ids, minlength=len(sizes))
        self.departure_starts = segment_offsets(self.departures)
        self.terms = terms[np.argsort(set_ids, kind="stable")]
        self.postings = set_ids[np.argsort(terms)]
        self.posting_sizes = np.bincount(terms, minlength=len(doc_freq))
        self.posting_starts = segment_offsets(self.posting_sizes)

    def similar_to(self, set_id: int, threshold_pct: int) -> np.ndarray:
        """Return a mask of the sets whose Jaccard similarity to set `set_id` is at least `threshold_pct` percent."""
        terms = self.terms[self.departure_starts[set_id] :][: self.departures[set_id]]
        matches = self.postings[
            concat_ranges(self.posting_starts[terms], self.posting_sizes[terms])
        ]
        sym_diff_sizes = (
            self.departures[set_id]
            + self.departures
            - 2 * np.bincount(matches, minlength=len(self.sizes))
        )
        total_sizes = self.sizes[set_id] + self.sizes
        return 100 * (total_sizes - sym_diff_sizes) >= threshold_pct * (
            total_sizes + sym_diff_sizes
        )


def merge_linked(
    index: SetIndex,
    labels: np.ndarray,
    probes: np.ndarray,
    anchor: int | None,
    threshold_pct: int,
):
    """Merge each probe's cluster with the clusters of its similar sets, keeping the smallest label.

    Probes already in the same cluster as `anchor` are skipped, except for the anchor itself, because every set outside
    that cluster finds its own matches.
    """
    labels = labels.copy()
    for probe in probes.tolist():
        if anchor is None or probe == anchor or labels[probe] != labels[anchor]:
            neighbor_labels = labels[index.similar_to(probe, threshold_pct)]
            if neighbor_labels.min() != neighbor_labels.max():
                labels[np.isin(labels, neighbor_labels)] = neighbor_labels.min()
    return labels
