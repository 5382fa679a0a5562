"""Queries that run each operator with production parameters on a full table read from a folder.

Large outputs such as token ids are reported as digests, which is sufficient for comparing runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latelane.llm import (
    bpe,
    chat,
    jaccard,
    licenses,
    packing,
    passages,
    pivots,
    sharding,
    toxicity,
    vantage,
)
from latelane.llm.tables import read_table, resolve_tokenizer_path
from latelane.session import staged

SHARDS, RECORD_HEADER_BYTES = 40, 16
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 1


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with turn tags, parse the output back and return the round-trip digests."""
    return chat.compute_round_trip_digests(
        chat.format_conversations(conversations, chat.compile_chat_template())
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    return jaccard.find_duplicate_components(
        read_table(spark, folder, "documents"),
        jaccard.SimilarityConfig(width=3, threshold=0.9),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return vantage.VantageIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def license_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families that each document declares."""
    docs = read_table(spark, folder, "documents")
    model = licenses.LicenseModel.fit(licenses.generate_notice_examples(spark))
    return licenses.aggregate_by_document(docs, model.scan(docs))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text_expr = "coalesce(text, '')"
    records = staged(
        read_table(spark, folder, "documents").selectExpr(
            "doc_id",
            f"bigint(octet_length({text_expr})) + {RECORD_HEADER_BYTES} AS size",
            f"crc32({text_expr}) AS text_crc32",
            f"xxhash64({text_expr}) AS text_hash",
        )
    )
    return sharding.assign_shards(
        records, SHARDS, col("size"), col("text_hash")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary. `covered_chars` is the last token's end offset."""
    tokenizer = bpe.ByteBpe.from_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.encode(read_table(spark, folder, "documents"), tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "token_ids",
        "coalesce(try_element_at(token_ends, -1), 0) AS covered_chars",
    )
    return bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "covered_chars",
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner products for each embedding whose id is divisible by 20, quantising in steps of 1/64."""
    embeddings = read_table(spark, folder, "embeddings")
    return pivots.top_inner_products(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20, scale=64
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of the production length and return the pieces with their token ids."""
    tokenizer = bpe.ByteBpe.from_json(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return packing.pack(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return every document with its removed spans."""
    deduplicated = passages.remove_duplicate_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    removed_chars_expr = (
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return deduplicated.selectExpr(
        "doc_id", "text", f"{removed_chars_expr} AS removed_chars", "removed_spans"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out_expr = "crc32(string(doc_id)) % 3 = 1"
    model = toxicity.fit(
        docs, read_table(spark, folder, "labels").filter(f"NOT ({held_out_expr})")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
    )
