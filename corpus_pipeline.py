"""Build packed training sequences from raw documents, removing toxic documents, near duplicates and repeated passages.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables folder> <output folder>

Each stage is checkpointed as Parquet in the shared folder and read back by the next, so losing an executor does not
recompute earlier stages. All stages except the last preserve their input columns. They accept nulls in any column,
empty and very long texts, duplicate rows and empty tables; see each stage's docstring for how these are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from latelane.llm import jaccard, passages, queries, toxicity
from latelane.llm.tables import read_table
from latelane.session import create_session, scratch, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar fitted to the labels in `sf_dir`. Keep null and empty texts."""
    model = toxicity.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no words or no id are not clustered."""
    return jaccard.deduplicate_by_component(
        docs, jaccard.SimilarityConfig(width=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each long duplicate passage from all but the first document containing it, and update `n_chars`.

    Documents reduced to whitespace are dropped. Unmodified documents are kept, even if blank.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("document"))
    has_removals = size("removed_spans") > 0
    deduped = passages.remove_duplicate_passages(nested_docs).filter(
        ~has_removals | col("text").rlike(r"\S")
    )
    n_chars = when(has_removals, length("text")).otherwise(col("document.n_chars"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduped.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids as chunks with sequence positions. A null or empty text yields only the end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with scratch(spark) as temp_checkpoint:
        for stage in cleaning_stages:
            # Only the input of the last stage has to outlive this call.
            checkpoint = staged if stage is cleaning_stages[-1] else temp_checkpoint
            docs = checkpoint(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, tokenise and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session(), arguments.tables).write.parquet(arguments.output)
