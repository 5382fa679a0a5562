"""Balance shards by byte size while keeping groups of rows together, using Karmarkar-Karp differencing.

Differencing is sequential, so it is applied hierarchically. Groups are hash-partitioned into batches, each batch is
reduced to one bundle per shard, and the bundles become the items of the next level, until one batch remains. At each
level, two batches are passed up unmerged. Their fine-grained items let the next level correct any imbalance caused
by a very large group or by the coarse granularity of the bundles.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, xxhash64

from latelane.functions.columns import named_columns
from latelane.operators.skew import auto_salted_join
from latelane.session import Stage, scratch, staged

_UNMERGED_BATCHES = 2


def partition_by_differencing(weights: Sequence[int], part_count: int) -> list[int]:
    """Return the part index of each item, using the largest differencing method.

    Each item starts as its own partial partition. The two with the largest spread between their heaviest and
    lightest part are merged, pairing the heaviest part of one with the lightest of the other, until one remains.
    A partial partition stores only its non-empty parts, as (load, representative item), heaviest first.
    """
    heap = [(-weight, item, [(weight, item)]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, partition_id, loads), (_, _, other_loads) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        empty_count = part_count - len(loads)
        for i, (load, item) in enumerate(other_loads[empty_count:], 1):
            target_load, target_item = loads[-i]
            loads[-i] = target_load + load, target_item
            merges.append((item, target_item))
        loads = sorted(loads + other_loads[:empty_count], reverse=True)
        min_load = loads[-1][0] if len(loads) == part_count else 0
        heapq.heappush(heap, (min_load - loads[0][0], partition_id, loads))
    assignments = [0] * len(weights)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for item, parent in reversed(merges):
        assignments[item] = assignments[parent]
    return assignments


def _assign_item_shards(
    items: DataFrame, shard_count: int, batch_size: int, stage: Stage
) -> DataFrame:
    """Assign each `item` to a `shard`, balancing the total `weight` across shards."""

    def partition_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("item")
        return batch.append_column(
            "part",
            pa.array(
                partition_by_differencing(batch["weight"].to_pylist(), shard_count),
                pa.int32(),
            ),
        )

    batch_count = math.ceil(items.count() / batch_size)
    batch_count = batch_count if batch_count > 2 * _UNMERGED_BATCHES else 1
    batched = items.selectExpr(
        "item", "weight", f"pmod(xxhash64({batch_count}, item), {batch_count}) AS batch"
    )
    partitioned = batched.groupBy("batch").applyInArrow(
        partition_batch, "item long, weight long, batch long, part int"
    )
    if batch_count == 1:
        return partitioned.selectExpr("item", "part AS shard")
    bundle_expr = (
        f"if(batch < {_UNMERGED_BATCHES}, item, xxhash64({batch_count}, batch, part))"
    )
    bundled_items = stage(
        partitioned.selectExpr("item", "weight", f"{bundle_expr} AS bundle")
    )
    bundles = bundled_items.groupBy(*named_columns(item="bundle")).agg(
        *named_columns(weight="sum(weight)")
    )
    bundle_shards = _assign_item_shards(bundles, shard_count, batch_size, stage).toDF(
        "bundle", "shard"
    )
    return bundled_items.join(bundle_shards, "bundle").select("item", "shard")


def _assign_slots(sharded_rows: DataFrame, lanes: int) -> DataFrame:
    """Number each shard's rows. Each of its `lanes` hash buckets is numbered separately, so no task sees a whole shard."""
    bucketed = sharded_rows.selectExpr("*", f"pmod(draw, {lanes}) AS lane")
    offset_expr = "sum(count(*)) OVER (PARTITION BY shard ORDER BY lane) - count(*)"
    bucket_offsets = bucketed.groupBy("shard", "lane").agg(
        *named_columns(first_slot=offset_expr)
    )
    row_index_expr = (
        "row_number() OVER (PARTITION BY shard, lane ORDER BY draw, item, weight) - 1"
    )
    return bucketed.join(bucket_offsets, ["shard", "lane"]).selectExpr(
        "row.*", "shard", f"first_slot + {row_index_expr} AS slot"
    )


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    size: Column,
    group_key: Column,
    items_per_shard: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, a contiguous index within the shard in a random order set by `seed`.

    Rows with the same `group_key` share a shard, and total `size` is balanced as evenly as the groups allow. Each
    batch has about `items_per_shard` items per shard. Use `write_shards` to write the result to files.

    A null size counts as 0, and null keys form one group. All rows are preserved, including duplicates and rows with
    a null id, as are all columns except an existing `shard` or `slot`. Ties between groups of equal size are broken
    by hash, so the result is independent of partitioning. With fewer groups than shards, the last shards are empty.
    """
    if shard_count < 1 or items_per_shard < 4:
        raise ValueError("There must be one shard and four items per shard at least.")
    rows = docs.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        xxhash64(group_key).alias("item"),
        coalesce(size.cast("long"), lit(0)).alias("weight"),
        xxhash64(lit(seed), "doc_id", group_key).alias("draw"),
    )
    with scratch(docs.sparkSession) as stage:
        items = stage(rows.groupBy("item").agg(*named_columns(weight="sum(weight)")))
        item_shards = staged(
            _assign_item_shards(
                items, shard_count, items_per_shard * shard_count, stage
            )
        )
    sharded_rows = auto_salted_join(rows, item_shards, "item", spread_by=["draw"])
    return _assign_slots(
        sharded_rows, lanes=math.isqrt(docs.count() // shard_count) + 1
    )


def write_shards(
    sharded_rows: DataFrame, folder: str, file_rows: int = 100_000
) -> DataFrame:
    """Write the result of `assign_shards` to a new folder, as Parquet partitioned by `shard=<n>/first_slot=<n>/`.

    Each file holds at most `file_rows` consecutive slots in order, so a large shard is written by many tasks. Returns
    a manifest read back from the output, with the `shard`, `first_slot`, `file`, `bytes` and `rows` of each file.
    Empty shards produce no files, and any existing `first_slot` column is replaced.
    """
    if file_rows < 1:
        raise ValueError("file_rows must be positive.")
    partition_cols = ["shard", "first_slot"]
    rows = sharded_rows.withColumn("first_slot", expr(f"slot - slot % {file_rows}"))
    rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    ).write.parquet(folder, partitionBy=partition_cols)
    written_rows = sharded_rows.sparkSession.read.schema(
        "slot long, shard int, first_slot long"
    ).parquet(folder)
    by_file = written_rows.groupBy(
        *partition_cols,
        *named_columns(file="_metadata.file_path", bytes="_metadata.file_size"),
    )
    return by_file.agg(*named_columns(rows="count(*)"))
