"""Byte-level BPE encoding and decoding of Arrow batches with the `tokenizers` library.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. Training data
loaders memory-map this format, and Spark can copy, hash and slice it without iterating over the ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import count, islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Tokenizer, models, pre_tokenizers

from latelane.llm.batches import (
    lengths_to_offsets,
    ragged_range,
    slice_batches,
    to_binary,
    to_bytes,
    to_lists,
)
from latelane.llm.shipping import broadcast

ID_TYPE = np.dtype("<u4")
# Each worker caches token ids by word and evicts entries when either limit is exceeded.
REMEMBERED_WORDS = 600_000
REMEMBERED_IDS = 4_000_000
_WORDS_PER_RUN = 256


def build_byte_to_unicode_table() -> list[str]:
    """Map each byte to a character: printable Latin-1 bytes to themselves, the rest to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = count(0x100)
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where the pre-tokenizer is guaranteed to split, so the words can be encoded independently.

    These are before a space or line feed that ends a whitespace run, and between a lowercase ASCII letter and a
    comma or full stop.
    """
    current, next_byte = data[:-1], data[1:]
    # Every non-ASCII whitespace character has a UTF-8 lead byte of C2, E1, E2 or E3.
    next_is_non_space = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (current == ord(" ")) | (current == ord("\n"))
    ) & next_is_non_space
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[1:-1] |= (
        (current >= ord("a"))
        & (current <= ord("z"))
        & ((next_byte == ord(",")) | (next_byte == ord(".")))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ByteBpe:
    """A byte-level BPE tokenizer with the GPT-2 split pattern. Special token strings are encoded as plain text."""

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if (
            not is_supported
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        ):
            raise ValueError(
                "The tokenizer must be byte-level and neither normalise, prefix, truncate nor pad."
            )
        char_to_byte = {
            char: byte for byte, char in enumerate(build_byte_to_unicode_table())
        }
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        if not char_to_byte.keys() <= vocabulary.keys():
            raise ValueError(
                "The vocabulary must have a token for each of the 256 bytes."
            )
        id_to_token = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocabulary.items()
        }
        id_to_token |= {
            id_: added.content.encode()
            for id_, added in tokenizer.get_added_tokens_decoder().items()
        }
        tokens = [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 1)]
        self.size = len(tokens)
        self._tokenizer = tokenizer
        self._tokens = pa.array(tokens, pa.binary())
        self._bytes = np.array([len(token) for token in tokens], np.int32)
        self._characters = np.array(
            [sum(byte >> 6 != 2 for byte in token) for token in tokens], np.int32
        )
        self._continues = np.array([b"\x80" <= token < b"\xc0" for token in tokens])
        self._known: dict[bytes, int] = {}
        self._known_ids = array("I")
        self._known_bounds = array("q", [0])

    @classmethod
    def from_json(cls, path: str) -> ByteBpe:
        """Load a `tokenizers` JSON file. The file only needs to exist on the machine that submits the job."""
        return cls(Tokenizer.from_file(path))

    @classmethod
    def from_ranks(cls, path: str) -> ByteBpe:
        """Load a tiktoken rank file. Any two tokens that concatenate to a third are merged at that token's rank."""
        byte_to_char = build_byte_to_unicode_table()
        ranks = {}
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines()):
            ranks["".join(byte_to_char[byte] for byte in base64.b64decode(token))] = (
                int(rank)
            )
        pairs = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in pairs if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer)

    def _forget(self) -> None:
        """Evict the newest cache entries, since the words seen first tend to be the most frequent."""
        n_retained = min(
            REMEMBERED_WORDS // 2,
            bisect_right(self._known_bounds, REMEMBERED_IDS // 2) - 1,
        )
        self._known = dict(islice(self._known.items(), n_retained))
        del (
            self._known_ids[self._known_bounds[n_retained] :],
            self._known_bounds[n_retained + 1 :],
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words, concatenating them into runs wherever the tokenizer would split them again."""
        data, offsets = to_bytes(words)
        is_run_boundary = ~np.isin(
            offsets, _find_word_boundaries(data, offsets[[0, -1]])
        ) | (np.diff(offsets, append=len(data)) <= 1)
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = to_binary(data, offsets[is_run_boundary]).cast(pa.string()).to_pylist()
        ids = array("I")
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        for encoding in self._tokenizer.encode_batch_fast(
            runs, add_special_tokens=False
        ):
            ids.fromlist(encoding.ids)
        ends = np.searchsorted(
            lengths_to_offsets(self._bytes[np.asarray(ids)]), offsets[1:]
        )
        self._known.update(
            zip(words.to_numpy(zero_copy_only=False), count(len(self._known)))
        )
        self._known_bounds.fromlist((ends + len(self._known_ids)).tolist())
        self._known_ids.extend(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flat token ids and row offsets. Each distinct word is tokenized once and cached."""
        if len(self._known) > REMEMBERED_WORDS or len(self._known_ids) > REMEMBERED_IDS:
            self._forget()
        data, text_offsets = to_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._known.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        cache_offsets = np.asarray(self._known_bounds)
        word_idx = words.indices.to_numpy()
        starts = cache_offsets[cache_idx].take(word_idx)
        lengths = (cache_offsets[cache_idx + 1] - cache_offsets[cache_idx]).take(
            word_idx
        )
        ids = (
            np.asarray(self._known_ids)
            .take(ragged_range(starts, lengths))
            .astype(ID_TYPE, copy=False)
        )
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def offsets(
        self, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end in its text, in code points. Tokens that split a character overlap."""
        char_counts = self._characters.take(ids)
        cumulative_chars = np.cumsum(
            np.append(np.int32(0), char_counts), dtype=np.int32
        )
        ends = cumulative_chars[1:] - np.repeat(
            cumulative_chars[row_offsets[:-1]], np.diff(row_offsets)
        )
        return ends - char_counts - self._continues.take(ids), ends

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to bytes. An out-of-vocabulary id raises an error."""
        data, token_offsets = to_bytes(self._tokens.take(ids))
        return to_binary(data, token_offsets[row_offsets])


def sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing invalid UTF-8 sequences with U+FFFD."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")


def encode(docs: DataFrame, bpe: ByteBpe, offsets: bool = True) -> DataFrame:
    """Tokenize each `text` in full, without a shuffle.

    Returns `doc_id`, `n_tokens`, `token_ids` and, if `offsets` is set, the arrays `token_starts` and `token_ends`.
    Emits one row per input row, including duplicates and rows with a null id. Null or empty text has no tokens.
    Other columns are ignored.
    """
    broadcast_bpe = broadcast(docs.sparkSession, bpe)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, row_offsets = broadcast_bpe.value.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(row_offsets),
                "token_ids": to_binary(ids, row_offsets),
            }
            if offsets:
                starts, ends = broadcast_bpe.value.offsets(ids, row_offsets)
                columns |= {
                    "token_starts": to_lists(starts, row_offsets),
                    "token_ends": to_lists(ends, row_offsets),
                }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, token_ids binary"
    offset_fields = (
        ", token_starts array<int>, token_ends array<int>" if offsets else ""
    )
    return sanitize_utf8(docs).mapInArrow(encode_batches, schema + offset_fields)


def decode(rows: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode `token_ids`, adding or replacing the `decoded_bytes` and `decoded_text` columns.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids start
    or end mid-character, the bytes are preserved and the text has U+FFFD there. Null `token_ids` are treated as empty.
    """
    broadcast_bpe = broadcast(rows.sparkSession, bpe)

    @arrow_udf("binary")
    def decode_token_ids(token_ids: pa.Array) -> pa.Array:
        decoded_batches = [pa.array([], pa.binary())]
        for batch in slice_batches([pa.record_batch({"ids": token_ids})], "ids"):
            data, offsets = to_bytes(batch["ids"])
            decoded_batches.append(
                broadcast_bpe.value.decode(
                    data.view(ID_TYPE), offsets // ID_TYPE.itemsize
                )
            )
        return pa.concat_arrays(decoded_batches)

    decoded = rows.withColumn("decoded_bytes", decode_token_ids("token_ids"))
    return decoded.withColumn(
        "decoded_text", expr("make_valid_utf8(string(decoded_bytes))")
    )
