"""Tests for Karmarkar-Karp differencing, shard assignment and shard writing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, octet_length

from latelane.llm import queries, sharding
from tests.llm.support import documents, table
from tests.support import assert_rows, read_rows


def shard_weight_range(weights, shard_ids, num_shards):
    return np.ptp(np.bincount(shard_ids, weights, minlength=num_shards))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("parts", "loads"),
    [(1, [30]), (2, [14, 16]), (3, [8, 11, 11]), (7, [4, 5, 6, 7, 8])],
)
def test_differencing_matches_textbook_example(parts, loads):
    weights = [8, 7, 6, 5, 4]
    assert (
        sorted(np.bincount(sharding.partition_by_differencing(weights, parts), weights))
        == loads
    )


def test_differencing_balances_better_than_greedy_assignment():
    weights = random.Random(1).sample(range(10**5, 10**6), 400)
    greedy_loads = [0] * 8
    for weight in sorted(weights, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += weight
    assert (
        shard_weight_range(weights, sharding.partition_by_differencing(weights, 8), 8)
        < np.ptp(greedy_loads) / 10
    )


def test_multilevel_assignment_balances_skewed_groups(spark):
    rng = random.Random(2)
    rows = [
        (i, i // 2, rng.randint(1, 5000)) if i % 3 else (i, None, 900)
        for i in range(12_000)
    ]
    docs = table(
        spark,
        rows,
        "doc_id long, family long, bytes long",
        clashing="item weight lane row draw",
    )

    def collect_assignments(docs):
        return sharding.assign_shards(
            docs, 5, col("bytes"), col("family"), items_per_shard=12
        ).collect()

    actual = collect_assignments(docs)
    assert_rows((row[:-2] for row in actual), docs.collect())
    assert len({(row.family, row.shard) for row in actual}) == len(
        {row.family for row in actual}
    )
    assert (
        shard_weight_range(
            [row.bytes for row in actual], [row.shard for row in actual], 5
        )
        < 500
    )
    assert_contiguous_slots(actual)
    assert_rows(collect_assignments(docs.repartition(3)), actual)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "a"),
        (4, "b"),
        (4, "b"),
        (5, "long" * 500_000),
    ]
    size = octet_length("text")
    group_key = col("text")
    actual = sharding.assign_shards(
        documents(spark, rows, clashing="shard slot"), 40, size, group_key
    ).collect()
    assert_rows((row[:-2] for row in actual), rows)
    assert sorted(Counter(row.shard for row in actual).values()) == [1, 1, 1, 2, 2]
    assert_contiguous_slots(actual)
    assert (
        sharding.assign_shards(documents(spark, []), 40, size, group_key).collect()
        == []
    )


def test_writes_all_rows_in_slot_order(spark, tmp_path):
    rows = [(i, "x" * (i % 40) or None) for i in range(100)]
    assigned = sharding.assign_shards(
        documents(spark, rows, clashing="file bytes"), 3, length("text"), col("text")
    )
    written_rows = []
    for entry in sharding.write_shards(
        assigned, f"{tmp_path}/shards", file_rows=16
    ).collect():
        content = pq.ParquetFile(entry.file.removeprefix("file:")).read().to_pydict()
        assert entry.rows <= 16 and content["slot"] == list(
            range(entry.first_slot, entry.first_slot + entry.rows)
        )
        written_rows += zip(
            content["doc_id"],
            content["text"],
            [entry.shard] * entry.rows,
            content["slot"],
        )
    assert_rows(
        assigned.select("doc_id", "text", "shard", "slot").collect(), written_rows
    )
    assert sharding.write_shards(assigned.limit(0), f"{tmp_path}/none").collect() == []


def test_sample_shards_are_balanced(spark, sample):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(sample, "documents")
    }
    actual = queries.balanced_shards(spark, sample).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows((row[:4] for row in actual), expected)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    assert (
        shard_weight_range(
            [row.size for row in actual], [row.shard for row in actual], 40
        )
        < 100
    )
    assert_contiguous_slots(actual)
