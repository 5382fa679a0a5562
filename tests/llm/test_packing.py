"""Tests for first-fit bin packing. Packed sequences must contain every token exactly once."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latelane.llm import bpe, packing, queries
from latelane.llm.tables import resolve_tokenizer_path
from tests.llm.support import documents, random_text
from tests.support import assert_rows, read_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteBpe.from_json(resolve_tokenizer_path("byte_bpe_50k.json"))


def expected_pieces(rows, capacity):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def checked_sequence_tokens(pieces):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@given(st.lists(st.integers(1, 20), max_size=200))
def test_packer_selects_first_bin_that_fits(lengths):
    packer = packing.FirstFitPacker(20)
    bins = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(i for i, used in enumerate(bins) if used + length <= 20)
        assert packer.place(length) == (expected_bin, bins[expected_bin])
        bins[expected_bin] += length


def test_packs_edge_case_rows_across_multiple_groups(spark, vocabulary):
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, rng.randrange(30))) for doc_id in range(300)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        rows[7],
        (-3, random_text(rng, 40_000)),
    ]
    docs = documents(spark, rows, clashing="group length start offset")
    pieces = packing.pack(
        docs, vocabulary, end_id=1, capacity=64, group_docs=100
    ).collect()
    assert_rows((piece[:5] for piece in pieces), expected_pieces(rows, 64))
    assert max(checked_sequence_tokens(pieces).values()) == 64
    assert_rows(
        packing.pack(docs.repartition(3), vocabulary, 1, 64, 100).collect(), pieces
    )
    assert packing.pack(documents(spark, []), vocabulary, end_id=1).collect() == []


def test_null_ids_do_not_cause_group_skew(spark, vocabulary):
    docs = documents(spark, [(None, " a" * length) for length in range(400)])
    pieces = packing.pack(docs, vocabulary, end_id=1, group_docs=50).collect()
    assert (
        len(pieces) == 400
        and max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, vocabulary):
    docs = documents(spark, [(1, " a" * 4), (2, " a" * 3), (3, " a")])
    sequences = packing.assemble_sequences(
        packing.pack(docs, vocabulary, end_id=1, capacity=8), pad_id=9, capacity=8
    ).collect()
    rows = [
        (row.doc_ids, row.offsets, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in sequences
    ]
    assert_rows(
        rows,
        [([1, 3], [0, 5], [257] * 4 + [1, 257, 1, 9]), ([2], [0], [257] * 3 + [1])],
    )


def test_packs_sample_with_high_utilization(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    pieces = queries.packed_pieces(spark, sample).collect()
    expected = [
        (*piece[:3], zlib.crc32(piece[4]), piece[3])
        for piece in expected_pieces(rows, 2048)
    ]
    assert_rows((piece[:5] for piece in pieces), expected)
    token_counts = checked_sequence_tokens(pieces)
    assert max(
        token_counts.values()
    ) <= 2048 and token_counts.total() > 0.99 * 2048 * len(token_counts)
