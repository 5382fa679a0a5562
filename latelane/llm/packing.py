"""Pack tokenised documents into training sequences using first-fit decreasing within random groups.

Spark hash-partitions documents into groups and sorts each group's chunks by descending length. Each task packs the
chunks in a streaming pass, holding only the remaining capacity of one group's sequences rather than their tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from latelane.functions.columns import named_columns
from latelane.llm.batches import ragged_range, slice_batches, to_binary, to_bytes
from latelane.llm.bpe import ID_TYPE, ByteBpe, sanitize_utf8
from latelane.llm.shipping import broadcast

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
# A sequence id stores its group in the high 32 bits and its index within the group in the low 32 bits.
_GROUP_SHIFT = 32


class FirstFitPacker:
    """Packer for equal-capacity bins, using a tournament tree that tracks the maximum free space per subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]

    def _double(self) -> None:
        num_leaves = len(self._room) // 2
        free_space = (
            [0] * (2 * num_leaves)
            + self._room[num_leaves:]
            + [self._capacity] * num_leaves
        )
        for node in range(2 * num_leaves - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        self._room = free_space

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the item's offset in that bin."""
        if self._room[1] < length:
            self._double()
        free_space = self._room
        num_leaves = len(self._room) // 2
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - num_leaves, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def _tokenize_and_split(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into chunks of `capacity` tokens plus any remainder."""
    broadcast_tokenizer = broadcast(docs.sparkSession, tokenizer)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids, doc_offsets = broadcast_tokenizer.value.encode(batch["text"])
            token_ids = np.insert(token_ids.astype(id_dtype), doc_offsets[1:], end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            token_counts = np.diff(doc_offsets)
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = capacity * ragged_range(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": token_counts[doc_indices],
                    "token_ids": to_binary(token_ids, chunk_offsets),
                }
            )

    return sanitize_utf8(docs).mapInArrow(split_into_chunks, _PIECE_SCHEMA)


def pack(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    capacity: int = 2048,
    group_docs: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and pack all tokens into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split. Groups hold `group_docs` documents on average; larger groups
    pack slightly more efficiently. Returns one row per chunk: `doc_id`, `start` in the document, `length`,
    `doc_tokens`, `token_ids`, `sequence_id` and `offset` in the sequence. Sequence ids are unique but not consecutive.

    A null or empty text yields only `end_id`. Duplicate rows and rows with a null id are packed like any other.
    Ties in chunk length are broken by `doc_id` and `start`, so the result does not depend on partitioning. Other
    columns are ignored, and an empty input produces no chunks.
    """
    if capacity < 1 or group_docs < 1:
        raise ValueError("capacity and group_docs must be positive.")
    num_groups = max(1, math.ceil(docs.count() / group_docs))
    # Most vocabularies need only two bytes per token id, which halves the shuffle size.
    shuffle_dtype = np.min_scalar_type(max(tokenizer.size - 1, end_id))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = packer = None
        for batch in slice_batches(batches, "token_ids"):
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(capacity)
                bin_idx, offset = packer.place(length)
                sequence_ids.append((group << _GROUP_SHIFT) + bin_idx)
                offsets.append(offset)
            token_bytes, byte_offsets = to_bytes(batch["token_ids"])
            token_ids = to_binary(
                token_bytes.view(shuffle_dtype).astype(ID_TYPE),
                byte_offsets // shuffle_dtype.itemsize,
            )
            passthrough_cols = {
                name: batch[name]
                for name in ("doc_id", "start", "length", "doc_tokens")
            }
            yield pa.record_batch(
                passthrough_cols
                | {
                    "token_ids": token_ids,
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    return (
        _tokenize_and_split(docs, tokenizer, capacity, end_id, shuffle_dtype)
        .selectExpr(
            "*", f"pmod(xxhash64({seed}, doc_id, doc_tokens), {num_groups}) AS group"
        )
        .repartition("group")
        .sortWithinPartitions("group", desc("length"), "doc_id", "start", "token_ids")
        .mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the chunks from `pack` into one row per sequence: `n_tokens`, `doc_ids`, `offsets` and `token_ids`.

    Sequences are padded to `capacity`, except those with a power-of-two length, which form their own batch shape.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        *named_columns(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, doc_id, token_ids)))",
        )
    )
    token_ids = "aggregate(pieces.token_ids, X'', (before, ids) -> concat(before, ids))"
    byte_length = (
        f"int({ID_TYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *named_columns(
            doc_ids="pieces.doc_id",
            offsets="pieces.offset",
            token_ids=f"rpad({token_ids}, {byte_length}, X'{pad_hex}')",
        ),
    )
