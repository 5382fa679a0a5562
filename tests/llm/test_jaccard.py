"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from latelane.llm import jaccard, queries
from latelane.llm.order_filter import Tile
from latelane.llm.shingles import WORD_HASH_BUCKETS, Shingler
from tests.llm.support import documents, random_text, words
from tests.support import assert_rows, read_rows


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def all_links(sets, threshold):
    for (left_id, left), (right_id, right) in itertools.combinations(
        sorted(sets.items()), 2
    ):
        if min(len(left), len(right)) >= threshold * max(len(left), len(right), 1):
            if (
                similarity := Fraction(len(left & right), len(left | right))
            ) >= threshold:
                yield left_id, right_id, float(similarity)


def expected_components(rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left_id, right_id, _ in all_links(sets, threshold):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def near_copies():
    """Return a cluster near the threshold, a chain of edits, texts sharing a passage, and exact duplicates."""
    rng = random.Random(1)

    def apply_edits(base, num_edits):
        edited = list(base)
        for _ in range(num_edits):
            i = rng.randrange(len(edited))
            edited[i : i + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
        return edited

    cluster_base = words(rng, 70)
    passage = words(rng, 60)
    chain = [words(rng, 80)]
    for _ in range(25):
        chain.append(apply_edits(chain[-1], 2))
    texts = (
        [apply_edits(cluster_base, rng.randint(1, 6)) for _ in range(160)]
        + chain
        + [cluster_base] * 30
    )
    texts += [passage + words(rng, rng.randint(3, 25)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts), -20))


@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0\0", max_size=24), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    sets = Shingler(width, np.zeros(WORD_HASH_BUCKETS, np.uint8)).sets(
        pa.array(texts, pa.string())
    )
    for text, tokens in zip(texts, sets, strict=True):
        assert len(tokens) == len(shingles(text, width))
        assert len(np.intersect1d(tokens, sets[0])) == len(
            shingles(text, width) & shingles(texts[0], width)
        )


def test_more_orders_reduce_candidates_without_losing_pairs():
    rng = np.random.default_rng(2)
    threshold = Fraction(4, 5)
    sets = [
        np.sort(rng.choice(40, rng.integers(24, 34), replace=False)).astype(np.uint64)
        for _ in range(150)
    ]
    expected = {
        pair[:2] for pair in all_links(dict(enumerate(map(set, sets))), threshold)
    }
    candidate_counts = []
    for num_orders in (1, 2, 8):
        tile = Tile(sets, np.zeros(len(sets)), threshold, num_orders)
        candidate_counts.append(
            sum(len(candidates) for _, candidates in tile.candidates())
        )
        assert {
            (j, i)
            for i, candidates in tile.candidates()
            for j in tile.verify(i, candidates)[0]
        } == expected
    assert expected and candidate_counts[0] > candidate_counts[1] > candidate_counts[2]


def test_components_when_neighbourhoods_exceed_tile_size(spark, near_copies):
    actual = jaccard.find_duplicate_components(
        documents(spark, near_copies),
        jaccard.SimilarityConfig(3, 0.8, tile_shingles=5000),
    )
    assert_rows(
        (row[:3] for row in actual.collect()),
        expected_components(near_copies, 3, Fraction(4, 5)),
    )


def test_pairs_and_membership_match_brute_force(spark, near_copies):
    pairs, membership = jaccard.find_similar_pairs(
        documents(spark, near_copies), jaccard.SimilarityConfig(tile_shingles=8000)
    )
    sets = {doc_id: frozenset(shingles(text, 5)) for doc_id, text in near_copies}
    canonical_ids = {}
    assert_rows(
        membership.collect(),
        [
            (doc_id, canonical_ids.setdefault(shingle_set, doc_id))
            for doc_id, shingle_set in sets.items()
        ],
    )
    assert_rows(
        pairs.collect(),
        all_links(
            {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()},
            Fraction(4, 5),
        ),
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(3), 300_000)
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two Words"),
        (6, "two\twords"),
        (7, "two"),
        (8, "É"),
    ]
    rows += [
        (9, "é"),
        (10, long_text),
        (11, long_text + " more"),
        (12, ten_words + " k l"),
        (13, ten_words + " k"),
        (13, ten_words + " k"),
    ]
    docs = documents(
        spark,
        [*rows, (None, "two"), (12, " ")],
        clashing="label tile block digest component_id",
    )
    actual = jaccard.find_duplicate_components(
        docs, jaccard.SimilarityConfig(3, 0.9)
    ).collect()
    expected = [
        *expected_components(rows, 3, Fraction(9, 10)),
        (None, 1, None),
        (12, 0, 12),
    ]
    assert_rows((row[:3] for row in actual), expected)
    assert (13, 9, 12, 13) in actual


def test_keeps_longest_text_for_duplicate_id(spark):
    expected = [(1, "the longer text"), (2, None), (None, "no id"), (None, "no id")]
    docs = documents(
        spark,
        [(1, None), (1, "short"), *expected, (2, None), (3, "The longer text")],
        clashing="winner",
    )
    assert_rows(
        jaccard.deduplicate_by_component(docs).collect(),
        [(*row, "other") for row in expected],
    )


def test_sample_components_match_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    actual = queries.near_duplicate_components(spark, sample).collect()
    assert_rows(
        (row[:3] for row in actual), expected_components(rows, 3, Fraction(9, 10))
    )
