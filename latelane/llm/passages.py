"""Remove long passages that are duplicated across documents, using content-defined chunking.

1. For each chunk digest, the first occurrence in the smallest `doc_id` is treated as the original.
2. Duplicate chunks in later documents are compared byte by byte with the text around their originals. This finds
   the exact passage boundaries and resolves nearly all duplicates.
3. The comparison is inconclusive when a passage's chunks first occur in a different context, e.g. when even earlier
   documents quote parts of it. Only in these regions of shared chunks is each word n-gram hashed and deduplicated
   individually. This detects such passages without removing text that merely concatenates short common lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, struct

from latelane.functions.columns import named_columns
from latelane.llm import gear
from latelane.llm.batches import slice_batches
from latelane.operators.skew import hot_keys, salted_join, auto_salted_join
from latelane.session import Stage, scratch, staged

Span = tuple[int, int]

# Maximum number of bytes a shared passage can extend beyond its outermost shared chunk.
_MARGIN = gear.WINDOW + gear.DIGEST_BYTES
# Duplicate chunks are fetched together if they have the same original and shift and fall in one segment of this size.
_SEGMENT_BYTES = 4096
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _chunk_documents(texts: DataFrame) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            chunks = gear.chunk_texts(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(chunks.rows),
                    "start": chunks.starts.astype(np.int32),
                    "length": chunks.lengths.astype(np.int32),
                    "digest": chunks.digests.view(np.int64),
                    "again": pd.Index(
                        chunks.digests.view(np.int64) + chunks.rows
                    ).duplicated(),
                }
            )

    return texts.mapInArrow(
        chunk_batches, "doc_id long, start int, length int, digest long, again boolean"
    )


def _extract_shared_excerpts(texts: DataFrame, stage: Stage) -> DataFrame:
    """Return the byte ranges (`first` to `last`) around each document's shared chunks, flagging duplicates as `copied`.

    For a range copied from another document, `content` holds the source text, whose offset differs by `shift` bytes.
    """
    with scratch(texts.sparkSession) as temp_stage:
        chunks = temp_stage(_chunk_documents(texts))
        originals = (
            chunks.where("NOT again")
            .groupBy("digest")
            .agg(
                *named_columns(
                    original="min(doc_id)",
                    original_start="min_by(start, doc_id)",
                    holders="count(*)",
                )
            )
            .where("holders > 1")
        )
        shared_ranges = stage(
            auto_salted_join(
                chunks.drop("again"), originals, "digest", spread_by=["doc_id", "start"]
            )
            .groupBy(
                "doc_id",
                "original",
                *named_columns(
                    shift="original_start - start",
                    stretch=f"start DIV {_SEGMENT_BYTES}",
                ),
            )
            .agg(
                *named_columns(
                    first=f"greatest(min(start) - {_MARGIN}, 0)",
                    last=f"max(start + length) + {_MARGIN}",
                )
            )
        )
    sources = texts.selectExpr("doc_id AS original", "binary(text) AS content")
    content = expr(
        "substring(content, greatest(first + shift, 0) + 1, last - greatest(first, -shift))"
    )
    with_sources = auto_salted_join(
        shared_ranges.where("doc_id > original"),
        sources,
        "original",
        spread_by=["doc_id"],
    )
    excerpt_expr = "struct(original, shift, first, last, doc_id > original OR shift <> 0 AS copied, content)"
    return (
        with_sources.withColumn("content", content)
        .unionByName(shared_ranges.where("doc_id = original"), allowMissingColumns=True)
        .selectExpr("doc_id", f"{excerpt_expr} AS excerpt")
    )


def _find_runs(mask: np.ndarray, min_length: int) -> list[list[int]]:
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    runs = np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= min_length].tolist()


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _word_ngram_bounds(
    data: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word n-gram in UTF-8 data.

    Words are delimited by ASCII whitespace, except that each kana or ideograph (U+3000 to U+9FFF) counts as one word.
    """
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_before = in_word[:-1]
    word_after = in_word[1:]
    is_boundary = word_before != word_after
    ideographs = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    is_boundary[ideographs] = is_boundary[ideographs + 3] = True
    ends = np.flatnonzero(is_boundary & word_before)[ngram_size - 1 :]
    return np.flatnonzero(is_boundary & word_after)[: len(ends)], ends


def _find_matching_spans(data: np.ndarray, excerpts: Iterable[dict]) -> Iterator[Span]:
    for excerpt in filter(itemgetter("content"), excerpts):
        offset = max(excerpt["first"], -excerpt["shift"])
        source = np.frombuffer(excerpt["content"], np.uint8)
        target = data[offset : offset + len(source)]
        for start, end in _find_runs(
            target == source[: len(target)], gear.DIGEST_BYTES
        ):
            yield offset + start, offset + end


def _compare_excerpts(
    text: bytes, excerpts: Sequence[dict], min_words: int
) -> tuple[list[Span], list[Span]]:
    """Return the spans confirmed to duplicate an original, and the unconfirmed candidate n-grams of `min_words` words."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = _word_ngram_bounds(data, min_words)
    is_confirmed, is_shared, is_copied = np.zeros((3, len(starts)), bool)

    def ngrams_within(start: int, end: int) -> slice:
        return slice(starts.searchsorted(start), ends.searchsorted(end, "right"))

    get_span = itemgetter("first", "last")
    alignment_key = itemgetter("original", "shift")
    for span in _merge_spans(map(get_span, excerpts)):
        is_shared[ngrams_within(*span)] = True
    for first, last in _merge_spans(
        get_span(excerpt) for excerpt in excerpts if excerpt["copied"]
    ):
        is_copied[ends.searchsorted(first, "right") : starts.searchsorted(last)] = True
    for _, aligned_excerpts in groupby(
        sorted(excerpts, key=alignment_key), alignment_key
    ):
        for span in _merge_spans(_find_matching_spans(data, aligned_excerpts)):
            is_confirmed[ngrams_within(*span)] = True
    is_unconfirmed = is_shared & is_copied & ~is_confirmed
    confirmed_spans = [
        (starts[first], ends[last - 1]) for first, last in _find_runs(is_confirmed, 1)
    ]
    return confirmed_spans, list(
        zip(starts[is_unconfirmed].tolist(), ends[is_unconfirmed].tolist())
    )


def _find_candidate_spans(
    texts: DataFrame, excerpts: DataFrame, min_words: int
) -> DataFrame:
    """Return the byte spans from `_compare_excerpts`. Spans not `proven` carry a 128-bit hash in `digest` and `rest`."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            spans, counts, hashes = [], [], bytearray()
            for text, doc_excerpts in zip(
                batch["content"].to_pylist(), batch["excerpts"]
            ):
                confirmed, unconfirmed = _compare_excerpts(
                    text, doc_excerpts.as_py(), min_words
                )
                spans += confirmed + unconfirmed
                counts += len(confirmed), len(unconfirmed)
                hashes += bytes(16 * len(confirmed))
                hashes += b"".join(
                    [
                        xxhash.xxh3_128_digest(text[start:end])
                        for start, end in unconfirmed
                    ]
                )
            row_indices, is_unconfirmed = np.divmod(
                np.repeat(np.arange(len(counts)), counts), 2
            )
            start, end = np.array(spans, np.int32).reshape(-1, 2).T
            hash_prefix, hash_suffix = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
            columns = {
                "start": start,
                "end": end,
                "proven": is_unconfirmed == 0,
                "digest": hash_prefix,
                "rest": hash_suffix,
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ("doc_id", "wording")}
                | columns
            )

    excerpts_by_doc = excerpts.groupBy("doc_id").agg(
        *named_columns(excerpts="collect_list(excerpt)")
    )
    candidate_docs = texts.join(
        excerpts_by_doc.where("array_contains(excerpts.copied, true)"), "doc_id"
    )
    return candidate_docs.selectExpr(
        "doc_id", "xxhash64(text) AS wording", "binary(text) AS content", "excerpts"
    ).mapInArrow(
        compare_batches,
        "doc_id long, wording long, start int, end int, proven boolean, digest long, rest long",
    )


def _find_duplicate_spans(candidates: DataFrame) -> DataFrame:
    """Return the `spans` to remove from each text. The text hash, `wording`, distinguishes rows with the same `doc_id`."""
    unconfirmed = candidates.where("NOT proven")
    doc_id_ranges = unconfirmed.groupBy("digest", "rest").agg(
        *named_columns(earliest="min(doc_id)", latest="max(doc_id)")
    )
    hot_digests = hot_keys(unconfirmed, "digest")
    duplicates = doc_id_ranges.where("earliest < latest")
    matched = salted_join(
        unconfirmed,
        duplicates,
        "digest",
        "inner",
        hot_digests,
        ["doc_id", "start"],
        also_on=["rest"],
    )
    spans = candidates.where("proven").union(
        matched.where("doc_id > earliest").select(candidates.columns)
    )
    return spans.groupBy("doc_id", "wording").agg(
        *named_columns(spans="collect_list(array(start, end))")
    )


def _remove_spans(text: bytes, spans: Iterable[Span]) -> tuple[str | None, list[Span]]:
    """Return the remaining text (None if unchanged) and the removed spans as code point offsets."""
    fragments = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in spans:
        fragments.append(text[byte_offset:start].decode())
        char_start = char_offset + len(fragments[-1])
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        removed_spans.append((char_start, char_offset))
    return (
        "".join([*fragments, text[byte_offset:].decode()]) if removed_spans else None
    ), removed_spans


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, spans_column: str | None = "removed_spans"
) -> DataFrame:
    """Remove from `text` each n-gram of `min_words` words that occurs byte for byte in a document with a smaller id.

    Duplicate passages of at least `gear.GUARANTEED_BYTES` bytes always share a chunk and are therefore detected;
    those half as long nearly always are. `spans_column` receives the `start` and `end` of each removed span as code
    point offsets into the input text, replacing any column of that name. All rows and other columns are preserved.
    Null or empty texts and rows with a null id are unchanged. Repetition within one document, or only among rows
    with the same `doc_id`, is not removed.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    with scratch(docs.sparkSession) as stage:
        duplicate_spans = staged(
            _find_duplicate_spans(
                stage(
                    _find_candidate_spans(
                        texts, stage(_extract_shared_excerpts(texts, stage)), min_words
                    )
                )
            )
        )

    @arrow_udf("struct<text: string, spans: array<struct<start: long, end: long>>>")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for content, spans in zip(contents, span_lists):
            text = content.as_py()
            results.append(
                _remove_spans(text, _merge_spans(spans.as_py())) if text else (None, [])
            )
        return pa.array(
            results, pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])
        )

    rows = docs.select(
        "doc_id",
        *named_columns(wording="xxhash64(make_valid_utf8(text))"),
        struct("*").alias("row"),
    )
    rows = rows.join(duplicate_spans, ["doc_id", "wording"], "left")
    # Only send texts with spans to remove to the Python workers.
    content = expr("if(spans IS NOT NULL, binary(make_valid_utf8(row.text)), NULL)")
    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and evaluate it twice.
    deduplicated = rows.select(
        "row", remove_spans_udf.asNondeterministic()(content, "spans").alias("trimmed")
    )
    row = col("row").withField("text", coalesce("trimmed.text", "row.text"))
    if spans_column:
        row = row.withField(spans_column, col("trimmed.spans"))
    return deduplicated.select(row.alias("row")).select("row.*")
