"""Encode texts as sets of word shingles, using 64-bit tokens that sort rare shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.llm.batches import mix64, slice_batches, hash_spans, to_bytes

# Number of hash buckets for word counts. A collision only overestimates a shingle's frequency.
WORD_HASH_BUCKETS = 1 << 18
_FREQUENCY_BITS = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's offsets into them."""
    data, offsets = to_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_before = in_word[:-1]
    word_after = in_word[1:]
    is_boundary = word_before != word_after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    return hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)


def _bucket_indices(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & (WORD_HASH_BUCKETS - 1)


@dataclass(frozen=True)
class Shingler:
    """Builds shingles of `width` words. A token's high byte increases with its words' bucket frequencies (`commonness`)."""

    width: int
    commonness: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct tokens. A text under `width` words yields one, or none if it has no words."""
        word_hashes, offsets = hash_words(texts)
        padding = self.width - 1
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        log_freqs = self.commonness.take(_bucket_indices(word_hashes)).astype(np.uint32)
        n = len(word_hashes) - padding
        shingle_hashes = word_hashes[:n]
        freq_sum = log_freqs[:n]
        min_freq = log_freqs[:n]
        for i in range(1, self.width):
            shingle_hashes = shingle_hashes * _MULTIPLIER + word_hashes[i : i + n]
            freq_sum = freq_sum + log_freqs[i : i + n]
            min_freq = np.minimum(min_freq, log_freqs[i : i + n])
        freq_scores = (freq_sum // self.width + min_freq).astype(np.uint64)
        tokens = (
            freq_scores << (64 - _FREQUENCY_BITS)
            | mix64(shingle_hashes) >> _FREQUENCY_BITS
        )
        word_counts = np.diff(offsets)
        starts = offsets[:-1] + padding * np.arange(len(word_counts))
        ends = starts + np.maximum(word_counts - padding, word_counts > 0)
        return [
            _deduplicate_tokens(tokens[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _deduplicate_tokens(tokens: np.ndarray) -> np.ndarray:
    tokens.sort()
    is_first = np.ones(len(tokens), bool)
    np.not_equal(tokens[1:], tokens[:-1], out=is_first[1:])
    return tokens[is_first]


def fit_shingler(docs: DataFrame, width: int) -> Shingler:
    """Fit a `Shingler` on corpus word counts. Tasks pre-aggregate by hash bucket, and only the totals are collected."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_HASH_BUCKETS, np.int64)
        for batch in slice_batches(batches, "text"):
            counts += np.bincount(
                _bucket_indices(hash_words(batch["text"])[0]),
                minlength=WORD_HASH_BUCKETS,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonempty_buckets, "words": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "cell long, words long"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(*named_columns(level="least(round(2.5 * log2(sum(words))), 127)"))
        .toArrow()
    )
    log_freqs = np.zeros(WORD_HASH_BUCKETS, np.uint8)
    log_freqs[totals["cell"].to_numpy()] = totals["level"].to_numpy()
    return Shingler(width, log_freqs)
