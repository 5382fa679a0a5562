"""Exact Jaccard self-join of documents on their sets of word shingles.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Build an inverted index of the representatives' prefixes under the first global order, rarest shingles first. The
   leader of a shared token is the smallest id in its posting list, and documents are grouped into neighbourhoods by
   leader. This puts every similar pair in a common neighbourhood without enumerating pairs. Prefixes are slightly
   extended, so similar sets share many prefix tokens and documents that only share a few lines can be pruned.
3. Combine or split neighbourhoods into tiles of bounded size. Within a tile, candidates must share prefix tokens
   under every global order before they are verified: see `order_filter`.
4. For connected components, first link each oversized neighbourhood in a linear pass. Only documents still outside
   its largest component are then compared with all the others, which avoids quadratic work on near-duplicates.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle.
A null or blank text yields none and never matches, nor does a row with a null `doc_id`. Rows with the same `doc_id`
are treated as one document. Other columns are ignored. The input is scanned three times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.llm.batches import lengths_to_offsets, slice_batches, to_lists
from latelane.llm.order_filter import Tile, prefix
from latelane.llm.shingles import fit_shingler
from latelane.llm.shipping import broadcast
from latelane.operators.frames import get_latest_per_key
from latelane.operators.graph import connected_components
from latelane.operators.skew import auto_salted_join
from latelane.session import Stage, scratch, staged

# Fixed per-document overhead added to the shingle count. It caps the number of documents in a tile.
_DOCUMENT_LOAD = 250
# In an oversized neighbourhood, (block size / this) anchor documents are replicated to all blocks to connect them.
_ANCHOR_DIVISOR = 8
# Indexed prefixes are extended by one token for every this many tokens of minimum required overlap.
_SURPLUS_DIVISOR = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words and inclusive Jaccard `threshold`. The other two settings only affect performance."""

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    tile_shingles: int = 400_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.orders, self.tile_shingles) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the other settings must be positive."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class _SimilarityJoin:
    """Join steps and staged DataFrames shared by the duplicate-component and similar-pair searches."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, stage: Stage):
        self.similarity, self.stage = similarity, stage
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        self.shingler = broadcast(
            docs.sparkSession, fit_shingler(texts, similarity.width)
        )
        profiles = stage(self._profiles(texts))
        representatives = profiles.groupBy("digest").agg(
            *named_columns(representative="min(doc_id)")
        )
        self.classes = stage(
            auto_salted_join(
                profiles.drop("prefix"), representatives, "digest", "left"
            ).drop("digest")
        )
        representative_keys = representatives.selectExpr(
            "digest", "representative AS doc_id"
        )
        self.members = self._neighbourhoods(
            stage(profiles.join(representative_keys, ["doc_id", "digest"], "left_semi"))
        )
        # The only shuffle of all texts. The member ids grow with the corpus; a hash join avoids sorting the texts.
        candidate_ids = self.members.select("doc_id").distinct().hint("shuffle_hash")
        self.texts = stage(
            texts.filter(r"text RLIKE r'\S'")
            .join(candidate_ids, "doc_id", "left_semi")
            .distinct()
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        shingler = self.shingler
        threshold = self.similarity.fraction

        def compute_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                shingle_sets = shingler.value.sets(batch["text"])
                sizes = np.array([len(tokens) for tokens in shingle_sets])
                extra_tokens = (
                    sizes
                    * threshold.numerator
                    // (threshold.denominator * _SURPLUS_DIVISOR)
                )
                prefixes = [
                    prefix(tokens, threshold, 0, extra)
                    for tokens, extra in zip(shingle_sets, extra_tokens)
                ]
                is_excluded = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
                    zero_copy_only=False
                )
                digests = pa.array(
                    [xxhash.xxh3_128_hexdigest(tokens) for tokens in shingle_sets],
                    pa.string(),
                    mask=is_excluded,
                )
                prefix_array = to_lists(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_offsets(list(map(len, prefixes))),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": sizes,
                        "digest": digests,
                        "prefix": prefix_array,
                    }
                )

        return texts.mapInArrow(
            compute_profiles,
            "doc_id long, n_shingles long, digest string, prefix array<long>",
        )

    def _neighbourhoods(self, profiles: DataFrame) -> DataFrame:
        """Return one row per (`leader`, `doc_id`), with its `load` and the neighbourhood's number of `blocks`."""
        numerator, denominator = self.similarity.fraction.as_integer_ratio()
        tile_capacity = self.similarity.tile_shingles
        extra_tokens_expr = (
            f"({{}} * {numerator} DIV {denominator * _SURPLUS_DIVISOR})".format
        )
        # Positional filter: the tokens remaining after one of the first shared tokens bound the other set's size.
        skipped_tokens = f"greatest(pos - {extra_tokens_expr('n_shingles')}, 0)"
        max_match_size = f"(n_shingles - {skipped_tokens}) * {numerator + denominator} DIV {numerator} - n_shingles"
        postings = profiles.selectExpr(
            "doc_id", "n_shingles", "posexplode(prefix) AS (pos, token)"
        )
        shared_tokens = (
            postings.groupBy("token")
            .agg(
                *named_columns(
                    leader="min(doc_id)",
                    posts="count(*)",
                    smallest="min(n_shingles)",
                    furthest=f"max({max_match_size})",
                )
            )
            .filter("posts > 1 AND smallest <= furthest")
        )
        # Similar documents share at least `prunable_count` + 1 indexed tokens and only need to match on the rarest.
        # Each document's `prunable_count` most frequent tokens, usually boilerplate, can therefore be pruned.
        prunable_count = extra_tokens_expr(
            f"(n_shingles * {numerator} DIV {denominator})"
        )
        cumulative_count = (
            "sum(count(*)) OVER (PARTITION BY doc_id ORDER BY posts DESC, leader)"
        )
        members = self.stage(
            auto_salted_join(postings, shared_tokens, "token", spread_by=["doc_id"])
            .filter(f"smallest <= {max_match_size} AND n_shingles <= furthest")
            .groupBy("doc_id", "n_shingles", "posts", "leader")
            .agg(*named_columns(up_to_here=cumulative_count))
            .filter(f"up_to_here > {prunable_count}")
            .groupBy("leader", "doc_id")
            .agg(
                *named_columns(
                    load=f"least(max(n_shingles) + {_DOCUMENT_LOAD}, {math.ceil(tile_capacity / 4)})"
                )
            )
        )
        sizes = members.groupBy("leader").agg(
            *named_columns(
                documents="count(*)", blocks=f"ceil(sum(load) / {tile_capacity})"
            )
        )
        return self.stage(
            auto_salted_join(
                members, sizes.filter("documents > 1").drop("documents"), "leader"
            )
        )

    def pooled_tiles(self) -> DataFrame:
        """Hash-partition single-block neighbourhoods into shared tiles."""
        single_block_members = self.members.filter("blocks = 1")
        [(total_load,)] = single_block_members.selectExpr(
            "coalesce(sum(load), 1)"
        ).collect()
        tile_expr = f"pmod(xxhash64(leader), {math.ceil(total_load / self.similarity.tile_shingles)})"
        return single_block_members.selectExpr(
            "doc_id", "doc_id AS label", f"{tile_expr} AS tile", "0L AS block"
        )

    def anchored_tiles(self) -> DataFrame:
        """Split oversized neighbourhoods into one tile per block, replicating a few anchor documents to each."""
        is_anchor = f"pmod(xxhash64(leader, doc_id), {_ANCHOR_DIVISOR} * blocks) = 0"
        blocks = f"if({is_anchor}, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
        assignments = self.members.filter("blocks > 1").selectExpr(
            "leader", "doc_id", f"explode({blocks}) AS block"
        )
        return assignments.selectExpr(
            "doc_id",
            "doc_id AS label",
            "xxhash64(leader, block) AS tile",
            "0L AS block",
        )

    def crossing_tiles(self, labels: DataFrame | None = None) -> DataFrame:
        """Build block-pair tiles for all pairs in an oversized neighbourhood, except within its largest component."""
        tile_capacity = self.similarity.tile_shingles
        multi_block_members = self.members.filter("blocks > 1").selectExpr(
            "leader", "doc_id", "load", "doc_id AS label"
        )
        if labels is not None:
            labelled = multi_block_members.join(
                labels.toDF("doc_id", "component"), "doc_id", "left"
            )
            multi_block_members = self.stage(
                labelled.selectExpr(
                    "leader", "doc_id", "load", "coalesce(component, label) AS label"
                )
            )
        block_counts = (
            multi_block_members.groupBy("leader", "label")
            .agg(*named_columns(load="sum(load)"))
            .groupBy("leader")
            .agg(
                *named_columns(
                    core="max_by(label, struct(load, label))",
                    core_blocks=f"ceil(max(load) / {tile_capacity})",
                    loose_blocks=f"ceil((sum(load) - max(load)) / {tile_capacity})",
                )
            )
            .filter("loose_blocks > 0")
        )
        doc_hash = "xxhash64(doc_id)"
        return (
            auto_salted_join(
                multi_block_members, block_counts, "leader", spread_by=["doc_id"]
            )
            .selectExpr(
                "*",
                f"if(label = core, loose_blocks + pmod({doc_hash}, core_blocks), pmod({doc_hash}, loose_blocks)) AS block",
                "explode(sequence(0, loose_blocks + if(label = core, 0, core_blocks) - 1)) AS facing",
            )
            .selectExpr(
                "doc_id",
                "label",
                "xxhash64(leader, least(block, facing), greatest(block, facing)) AS tile",
                "block",
            )
        )

    def compare(
        self,
        tiles: DataFrame,
        compare_fn: Callable[[Tile, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Join texts to their tile assignments and apply `compare_fn` to each tile and its labels."""
        shingler = self.shingler
        threshold = self.similarity.fraction
        orders = self.similarity.orders

        def compare_tile(table: pa.Table) -> pa.Table:
            batches = slice_batches(table.to_batches(), "text")
            shingle_sets = [
                tokens
                for batch in batches
                for tokens in shingler.value.sets(batch["text"])
            ]
            return pa.table(
                compare_fn(
                    Tile(shingle_sets, table["block"].to_numpy(), threshold, orders),
                    table["label"].to_numpy(),
                )
            )

        return (
            tiles.distinct()
            .join(self.texts, "doc_id")
            .groupBy("tile")
            .applyInArrow(compare_tile, schema)
        )


def _find_component_merges(tile: Tile, labels: np.ndarray) -> dict:
    merged = tile.merge(labels)
    new_labels, old_labels = np.unique(
        np.stack([merged, labels])[:, merged != labels], axis=1
    )
    return {"one": new_labels, "other": old_labels}


def _find_similarity_edges(tile: Tile, ids: np.ndarray) -> dict:
    edges = [(ids[:0], ids[:0], np.empty(0))]
    for idx, candidates in tile.candidates():
        matches, similarities = tile.verify(idx, candidates)
        edges.append(
            (
                np.minimum(ids[idx], ids[matches]),
                np.maximum(ids[idx], ids[matches]),
                similarities,
            )
        )
    return dict(zip(("one", "other", "similarity"), map(np.concatenate, zip(*edges))))


def find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `representative` for each input row.

    `component_id` is the smallest id in the connected component; `representative` is the smallest with the same set.
    """
    with scratch(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, similarity, stage)
        initial_tiles = join.pooled_tiles().union(join.anchored_tiles())
        labels = connected_components(
            join.compare(initial_tiles, _find_component_merges, "one long, other long")
        )
        remaining_tiles = stage(join.crossing_tiles(labels))
        if not remaining_tiles.isEmpty():
            labels = connected_components(
                join.compare(
                    remaining_tiles, _find_component_merges, "one long, other long"
                ).union(labels)
            )
        labelled = auto_salted_join(
            join.classes,
            labels.toDF("representative", "component"),
            "representative",
            "left",
        )
        return staged(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, representative, doc_id) AS component_id",
                "coalesce(representative, doc_id) AS representative",
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar representative pairs (`one` < `other`, `similarity`) and a `doc_id` to `representative` mapping.

    The pair count is quadratic in the number of near-duplicates. Prefer `find_duplicate_components` unless the
    pairs are needed.
    """
    with scratch(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, similarity, stage)
        tiles = join.pooled_tiles().union(join.crossing_tiles())
        edges = (
            join.compare(
                tiles, _find_similarity_edges, "one long, other long, similarity double"
            )
            .filter("one < other")
            .distinct()
        )
        membership = join.classes.selectExpr(
            "doc_id", "coalesce(representative, doc_id) AS representative"
        )
        return staged(edges), staged(membership)


def deduplicate_by_component(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows share that id, keep one with the longest text, regardless of row order. Keep all null-id rows.
    """
    duplicate_ids = (
        find_duplicate_components(docs, similarity)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    deduplicated = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = get_latest_per_key(
        deduplicated, ["doc_id"], ["octet_length(text)", "xxhash64(text)"]
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)
