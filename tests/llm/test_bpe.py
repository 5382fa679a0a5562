"""Test BPE encoding against tiktoken and the tokenizers library on full texts, and round-trip decoding."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from latelane.llm import bpe, queries
from latelane.llm.tables import resolve_tokenizer_path
from tests.llm.support import documents, random_text, table
from tests.support import assert_rows, read_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"   \n\n\t\r.,'stZé1\x00\x1c\x85\xa0 　—漢\N{PACKAGE}",
    "ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(6000)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteBpe.from_json(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def split_rows(values, row_offsets):
    return [row.tolist() for row in np.split(values, row_offsets[1:-1])]


def test_rank_encoding_matches_tiktoken_regardless_of_cache_state(
    texts, by_ranks, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 1500)
    vocabulary = bpe.ByteBpe.from_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        assert split_rows(*vocabulary.encode(pa.array(batch))) == list(
            map(by_ranks, batch)
        )


def test_ids_and_offsets_match_tokenizers_on_full_texts(texts, vocabulary):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False) for text in texts
    ]
    ids, row_offsets = vocabulary.encode(pa.array(texts))
    assert split_rows(ids, row_offsets) == [encoding.ids for encoding in expected]
    token_offsets = split_rows(
        np.stack(vocabulary.offsets(ids, row_offsets), axis=1), row_offsets
    )
    assert token_offsets == [list(map(list, encoding.offsets)) for encoding in expected]
    assert vocabulary.decode(ids, row_offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe.from_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "漢字"),
        (3, "漢字"),
        (4, random_text(random.Random(2), 300_000)),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows, clashing="token_ids n_tokens"), vocabulary
    )
    decoded_df = bpe.decode(
        encoded_df.selectExpr("*", "0 AS decoded_bytes"), vocabulary
    ).select("doc_id", "decoded_text")
    assert_rows(decoded_df.collect(), [(doc_id, text or "") for doc_id, text in rows])
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decodes_ids_split_inside_multibyte_character(spark, vocabulary):
    ids, _ = vocabulary.encode(pa.array(["a\N{PACKAGE}"]))
    split_ids_df = table(
        spark, [(ids[:2].tobytes(),), (ids[2:].tobytes(),), (None,)], "token_ids binary"
    )
    first_row, second_row, null_row = bpe.decode(split_ids_df, vocabulary).collect()
    assert first_row.decoded_bytes + second_row.decoded_bytes == "a\N{PACKAGE}".encode()
    assert (first_row.decoded_text, null_row.decoded_text) == (
        "a\N{REPLACEMENT CHARACTER}",
        "",
    )


def test_token_round_trip_matches_reference_on_sample(spark, sample, by_ranks):
    expected = []
    for row in read_rows(sample, "documents"):
        ids = np.array(by_ranks(row["text"]), "<u4")
        hashes = [
            hashlib.sha256(content).hexdigest()
            for content in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *hashes, len(row["text"])))
    assert_rows(queries.token_round_trip(spark, sample).collect(), expected)
