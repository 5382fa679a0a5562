"""Exact Jaccard comparison of the shingle sets in one tile, with prefix filtering under several global token orders.

Two sets that meet the threshold share a prefix token under any fixed global token order. Each order is therefore
a filter with no false negatives, and only pairs that pass every filter are verified (Rong et al.,
"Efficient and scalable processing of string similarity join", 2013).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from latelane.llm.batches import lengths_to_offsets, mix64


def prefix(
    tokens: np.ndarray, threshold: Fraction, order: int = 0, extra_tokens: int = 0
) -> np.ndarray:
    """Return the prefix of a sorted token set under `order`: 0 is rarest first, other values are pseudo-random.

    The prefixes of similar sets share at least `extra_tokens` + 1 tokens.
    """
    length = (
        len(tokens)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
        + extra_tokens
    )
    ranked = (
        np.partition(mix64(tokens + np.uint64(order)), length - 1) if order else tokens
    )
    return ranked[:length]


def _encode_tokens(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate the token sets and dictionary-encode them as zero-based integers."""
    return pa.array(np.concatenate(token_sets)).dictionary_encode().indices.to_numpy()


def _prefix_overlap_bitmasks(prefixes: Sequence[np.ndarray]) -> list[int]:
    """Return a bitmask for each prefix, marking the prefixes that share a token with it."""
    token_ids = _encode_tokens(prefixes)
    prefix_indices = np.repeat(
        np.arange(len(prefixes)), [len(tokens) for tokens in prefixes]
    )
    is_shared = np.bincount(token_ids)[token_ids] > 1
    postings = list(
        zip(token_ids[is_shared].tolist(), prefix_indices[is_shared].tolist())
    )
    token_masks = defaultdict(int)
    overlap_masks = [0] * len(prefixes)
    for token_id, prefix_idx in postings:
        token_masks[token_id] |= 1 << prefix_idx
    for token_id, prefix_idx in postings:
        overlap_masks[prefix_idx] |= token_masks[token_id]
    return overlap_masks


class Tile:
    """Non-empty token sets, indexed by position. If they span two `blocks`, only cross-block pairs are compared."""

    def __init__(
        self,
        token_sets: Sequence[np.ndarray],
        blocks: np.ndarray,
        threshold: Fraction,
        orders: int,
    ):
        self._threshold = threshold
        self._blocks = (
            blocks if blocks.min() < blocks.max() else np.arange(len(token_sets))
        )
        self._sizes = np.array([len(tokens) for tokens in token_sets])
        self._sets = np.split(
            _encode_tokens(token_sets), lengths_to_offsets(self._sizes)[1:-1]
        )
        self._marks = np.zeros(self._sizes.sum(), bool)
        self._partners = [(1 << idx) - 1 for idx in range(len(token_sets))]
        for order in range(orders):
            overlap_masks = _prefix_overlap_bitmasks(
                [prefix(tokens, threshold, order) for tokens in token_sets]
            )
            self._partners = [
                mask & overlap_mask
                for mask, overlap_mask in zip(self._partners, overlap_masks)
            ]

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the earlier indices that pass the length filter and every prefix filter."""
        numerator, denominator = self._threshold.as_integer_ratio()
        for idx, candidate_mask in enumerate(self._partners):
            if candidate_mask:
                bits = np.frombuffer(
                    candidate_mask.to_bytes(idx // 8 + 1, "little"), np.uint8
                )
                candidates = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
                size = self._sizes[idx]
                sizes = self._sizes[candidates]
                passes_length_filter = denominator * np.minimum(
                    size, sizes
                ) >= numerator * np.maximum(size, sizes)
                if len(
                    candidates := candidates[
                        passes_length_filter
                        & (self._blocks[candidates] != self._blocks[idx])
                    ]
                ):
                    yield idx, candidates

    def verify(self, idx: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` whose Jaccard similarity to set `idx` meets the threshold, and their scores."""
        self._marks[self._sets[idx]] = True
        is_shared = self._marks.take(
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        )
        self._marks[self._sets[idx]] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[idx] + self._sizes[candidates] - overlaps
        is_similar = (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
        return candidates[is_similar], (overlaps / union_sizes)[is_similar]

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Assign each connected component its smallest label, skipping verification of already connected pairs."""
        labels = labels.copy()
        for idx, candidates in self.candidates():
            # Start with a small batch: among near-duplicates, one early match connects the set to the whole cluster.
            batch_size = 4
            while len(candidates := candidates[labels[candidates] != labels[idx]]):
                matched_labels = labels[
                    [idx, *self.verify(idx, candidates[:batch_size])[0]]
                ]
                if len(matched_labels) > 1:
                    labels[np.isin(labels, matched_labels)] = matched_labels.min()
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
        return labels
