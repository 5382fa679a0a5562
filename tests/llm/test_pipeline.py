"""Tests for the corpus pipeline stages. All documents, including the abusive text, are synthetic."""

import random

import pytest

import corpus_pipeline
from latelane.llm import bpe
from latelane.llm.tables import resolve_tokenizer_path
from tests.llm.support import random_text, table
from tests.support import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "score row document removed_spans component_id group"


def make_document_rows(texts):
    return [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def expected():
    """Return the input documents followed by the expected output of each stage except the last."""
    rng = random.Random(1)
    essay, passage, first_prefix, second_prefix = (
        random_text(rng, count) for count in (300, 70, 90, 90)
    )
    clean = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "no id"),
        (5, essay),
        (7, f"{first_prefix} {passage}"),
    ]
    overlapping = [(8, f"{second_prefix}! {passage}"), (9, f"{passage}\n")]
    duplicates = [(6, f"{essay} thanks"), (10, essay), (5, essay)]
    toxic = [(4, f"{essay} you worthless idiot")]
    return [
        clean + overlapping + duplicates + toxic,
        clean + overlapping + duplicates,
        clean + overlapping,
        [*clean, (8, f"{second_prefix}! ")],
    ]


def write_corpus(spark, folder, texts):
    table(
        spark, make_document_rows(texts), DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, [], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path, expected):
    folder = write_corpus(spark, tmp_path, expected[0])
    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected[1:]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert_rows(
            (row[:5] for row in docs.collect()), make_document_rows(expected_texts)
        )
    vocabulary = bpe.ByteBpe.from_json(resolve_tokenizer_path("byte_bpe_50k.json"))
    pieces = bpe.decode(corpus_pipeline.STAGES[-1][1](spark, docs, folder), vocabulary)
    # The end-of-document token (ID 1) decodes to a quotation mark.
    expected_decoded = [(doc_id, f'{text or ""}"') for doc_id, text in expected[-1]]
    assert_rows(pieces.select("doc_id", "decoded_text").collect(), expected_decoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
