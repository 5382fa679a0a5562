"""Tests for content-defined chunking and passage deduplication on synthetic cases."""

import random

import numpy as np
import pyarrow as pa

from latelane.llm import gear, passages, queries
from tests.llm.support import documents, random_text
from tests.support import assert_rows, read_rows


def digests(text):
    return gear.chunk_texts(pa.array([text])).digests.tolist()


def test_rolling_hash_matches_recurrence():
    data = np.random.default_rng(1).integers(0, 256, 300, np.uint8)
    value = 0
    expected = []
    for byte in data:
        value = ((value << 1) + int(gear.rolling_hashes(byte[None])[0])) % 2**16
        expected.append(value)
    assert gear.rolling_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    text = random_text(random.Random(2), 2000)
    before = digests(text)
    after = digests(f"a new start {text[:5000]}x{text[5000:]}")
    assert len(before) > 200 and len(set(before) - set(after)) <= 8


def test_chunks_are_bounded_and_independent_of_batching():
    rng = random.Random(3)
    texts = [random_text(rng, rng.randrange(60)) for _ in range(200)] + [
        "",
        "a" * 3000,
        "ha " * 1000,
    ]
    chunks = gear.chunk_texts(pa.array([None, *texts]))
    assert chunks.digests.tolist() == [
        digest for text in texts for digest in digests(text)
    ]
    assert chunks.lengths.max() <= gear.WINDOW and len(digests("a" * 3000)) < 100


def test_passage_of_guaranteed_length_always_yields_shared_chunk():
    rng = random.Random(4)
    for _ in range(1000):
        passage = random_text(rng, 60).replace("é", "e")[: gear.GUARANTEED_BYTES]
        left, right = (
            random_text(rng, rng.randrange(30)) + passage + random_text(rng, 20)
            for _ in range(2)
        )
        assert set(digests(left)) & set(digests(right))


def test_removes_duplicate_passages_at_exact_word_boundaries(spark):
    rng, rows, expected = random.Random(5), [], []
    for length, num_copies in [(49, 3), (50, 3), (51, 3), (900, 3), (60, 1200)]:
        passage = random_text(rng, length)
        for copy_index in range(num_copies):
            doc_id = len(rows)
            prefix = f"{random_text(rng, rng.randrange(40))} {doc_id} "
            suffix = f" {doc_id} {random_text(rng, 9)}"
            rows.append((doc_id, prefix + passage + suffix))
            deduplicated = (
                doc_id,
                prefix + suffix,
                [(len(prefix), len(prefix + passage))],
            )
            expected.append(
                deduplicated if copy_index and length >= 50 else (*rows[-1], [])
            )
    actual = passages.remove_duplicate_passages(documents(spark, rows)).collect()
    assert (
        sorted(
            (row.doc_id, row.text, list(map(tuple, row.removed_spans)))
            for row in actual
        )
        == expected
    )


def expected_remaining_words(rows, min_words):
    """Yield each document's words after brute-force removal of n-grams seen in an earlier document."""
    first_doc_ids = {}
    for doc_id, text in sorted(rows):
        words, removed_indices = text.split(), set()
        for i in range(len(words) - min_words + 1):
            if (
                first_doc_ids.setdefault(tuple(words[i : i + min_words]), doc_id)
                < doc_id
            ):
                removed_indices.update(range(i, i + min_words))
        yield doc_id, [word for i, word in enumerate(words) if i not in removed_indices]


def test_quoted_concatenated_and_edited_texts_match_brute_force(spark):
    rng, texts = random.Random(7), []

    def generate_words(count):
        return [f"{rng.getrandbits(24):06x}" for _ in range(count)]

    for _ in range(20):
        passage = generate_words(rng.randint(50, 58))
        texts += [
            passage[6:-6],
            passage[:30],
            *(generate_words(9) + passage + generate_words(9) for _ in range(2)),
        ]
        passage = generate_words(55)
        texts += [
            passage[:40] + generate_words(20) + passage,
            generate_words(5) + passage,
        ]
    lines = [generate_words(rng.randint(8, 30)) for _ in range(9)]
    texts += [sum(rng.choices(lines, k=rng.randint(1, 7)), []) for _ in range(200)]
    variants = [generate_words(1500)]
    for _ in range(30):
        variants.append(
            [
                generate_words(1)[0] if rng.random() < 0.02 else word
                for word in rng.choice(variants)
            ]
        )
    rows = list(enumerate(map(" ".join, texts + rng.sample(variants, len(variants)))))
    actual = passages.remove_duplicate_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text.split()) for row in actual) == list(
        expected_remaining_words(rows, 50)
    )


def test_texts_with_same_id_are_trimmed_independently(spark):
    passage, unique_text = (random_text(random.Random(seed), 80) for seed in (8, 9))
    actual = passages.remove_duplicate_passages(
        documents(
            spark, [(1, passage), (2, passage), (2, unique_text), (2, None), (2, "")]
        )
    )
    assert_rows(
        (row[:2] for row in actual.collect()),
        [(1, passage), (2, ""), (2, unique_text), (2, None), (2, "")],
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 200_000)
    passage = random_text(rng, 80)
    repetitive_text = " ".join(["ha"] * 200)
    ideographs = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(90))
    unchanged = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{passage} {passage}"),
        (4, f"{passage} {passage}"),
        (None, passage),
        (5, repetitive_text),
    ]
    unchanged += [(6, f"一{ideographs}一"), (7, "too short"), (8, "too short")]
    rows = [
        *unchanged,
        (9, f"{long_text} more"),
        (10, repetitive_text),
        (11, f"丁{ideographs}丁"),
    ]
    docs = documents(
        spark, rows, clashing="removed_spans row excerpts trimmed start digest"
    )
    actual = passages.remove_duplicate_passages(docs)
    assert actual.columns == docs.columns
    assert_rows(
        (row[:2] for row in actual.collect()),
        [*unchanged, (9, " more"), (10, ""), (11, "丁丁")],
    )


def test_deduplicated_sample_documents_share_no_fifty_word_passage(spark, sample):
    def find_docs_with_duplicates(texts):
        first_doc_ids = {}
        for doc_id, text in sorted(texts.items()):
            words = text.split(" ")
            ngram_hashes = (
                hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)
            )
            if {
                first_doc_ids.setdefault(ngram_hash, doc_id)
                for ngram_hash in ngram_hashes
            } - {doc_id}:
                yield doc_id

    before = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    after = queries.repeated_passages(spark, sample).collect()
    assert all(
        len(row.text) + row.removed_chars == len(before[row.doc_id]) for row in after
    )
    changed_ids = {row.doc_id for row in after if row.removed_chars}
    expected_ids = set(find_docs_with_duplicates(before))
    assert (
        expected_ids
        and expected_ids <= changed_ids
        and len(changed_ids) < 1.1 * len(expected_ids)
    )
    assert not list(find_docs_with_duplicates({row.doc_id: row.text for row in after}))
