"""Content-defined chunking with a gear rolling hash.

A cut point is placed wherever the hash is the minimum of a sliding window of WINDOW positions. Cut points therefore
depend only on nearby bytes, and an insertion only affects the neighbouring ones. Unlike testing the hash against a
bit mask, this bounds chunk size without a hard limit, which would make cut points depend on where the text begins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from latelane.llm.batches import mix64, hash_spans, to_bytes

# The hash covers the last HASH_BYTES bytes. Chunks are at most WINDOW bytes long, and half that on average.
HASH_BYTES, WINDOW = 16, 96
# Minimum bytes per digest. Shorter chunks would match by chance, so their digests include the following bytes.
DIGEST_BYTES = 32
# Texts with a common substring of this many bytes are guaranteed to share a chunk.
GUARANTEED_BYTES = 2 * WINDOW + HASH_BYTES

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


class Chunks(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    digests: np.ndarray


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit `hash = (hash << 1) + gear[byte]` at every byte. Each pass doubles the bytes covered."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < HASH_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sliding_window_reduce(values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    width = 1
    while step := min(width, WINDOW - width):
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _find_cut_points(hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the sliding-window minima. A hash of 0 marks padding."""
    minima = _sliding_window_reduce(np.pad(hashes, WINDOW - 1), np.minimum)
    cuts = np.flatnonzero(
        (hashes == _sliding_window_reduce(minima, np.maximum)) & (hashes > 0)
    )
    # Periodic text repeats its minimum in every period. Within such a run, keep one cut point per half window.
    is_repeat = np.append(
        False, (np.diff(hashes[cuts]) == 0) & (np.diff(cuts) < WINDOW // 2)
    )[: len(cuts)]
    buckets = (cuts - np.maximum.accumulate(np.where(is_repeat, 0, cuts))) // (
        WINDOW // 2
    )
    return cuts[~is_repeat | (np.diff(buckets, prepend=0) > 0)]


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split each text into chunks of UTF-8 bytes, dropping any that start less than DIGEST_BYTES from the end."""
    data, offsets = to_bytes(texts)
    # Pad before each text so that its cut points are independent of adjacent texts in the batch.
    pad_width = WINDOW // 2
    data = np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
    text_starts = offsets[:-1] + pad_width * np.arange(1, len(offsets))
    text_ends = text_starts + np.diff(offsets)
    hashes = rolling_hashes(data) | 1
    hashes[text_starts[:, None] - np.arange(1, pad_width + 1)] = 0
    cuts = np.sort(np.append(_find_cut_points(hashes), text_starts))
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]
    row_indices = np.searchsorted(text_starts, cuts, side="right") - 1
    lengths = np.maximum(
        np.minimum(np.append(cuts[1:], len(data)), text_ends[row_indices]) - cuts,
        DIGEST_BYTES,
    )
    in_bounds = cuts + lengths <= text_ends[row_indices]
    row_indices = row_indices[in_bounds]
    cuts = cuts[in_bounds]
    lengths = lengths[in_bounds]
    return Chunks(
        row_indices,
        cuts - text_starts[row_indices],
        lengths,
        hash_spans(data, cuts, lengths),
    )
