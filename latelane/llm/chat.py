"""Render conversations as training text, with spans for loss masking."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latelane.functions.columns import named_columns
from latelane.llm.batches import slice_batches
from latelane.llm.templates import FUNCTIONS, Template
from latelane.operators.ranking import with_range_buckets
from latelane.operators.skew import hot_keys

TURN_TAGS = """\
{% for message in messages -%}
<turn><role>{{ escape(message.role) }}</role>
    {%- if message.role in learned_roles -%}
        {% generation %}{{ escape(message.text) }}{% endgeneration %}
    {%- else -%}
        {{ escape(message.text) }}
    {%- endif -%}
</turn>
{% endfor -%}
{% if add_generation_prompt %}<turn><role>{{ learned_roles[0] }}</role>{% endif %}"""
TURN_TAG_CONTROLS = ("<turn>", "</turn>", "<role>", "</role>")

_TAGGED_TURN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROWS_PER_BATCH = 256
_PART_SCHEMA = """conv_id long, first_turn long, n_turns long, total_turns long, text string,
    loss_spans array<struct<start: long, end: long>>"""
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def make_escaper(control_tokens: Sequence[str]) -> Callable[[str], str]:
    """Return a function that doubles backslashes and escapes every control token by inserting a backslash into it."""
    if not control_tokens or any(
        len(token) < 2 or "\\" in token for token in control_tokens
    ):
        raise ValueError(
            "Control strings need two characters at least, and no backslash."
        )
    pattern = re.compile(
        "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
    )
    return lambda text: pattern.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def compile_chat_template(
    source: str = TURN_TAGS,
    control_tokens: Sequence[str] = TURN_TAG_CONTROLS,
    **constants: object,
) -> Template:
    """Compile a template with `escape` for its control tokens. Extra keywords set constants, e.g. `learned_roles`."""
    defaults = {"learned_roles": ("assistant",), "add_generation_prompt": False}
    return Template(
        source,
        defaults | constants,
        FUNCTIONS | {"escape": make_escaper(control_tokens)},
    )


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, one batch slice at a time to limit memory use."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = transform(
            row for batch in slice_batches(batches, "text") for row in batch.to_pylist()
        )
        for batch_rows in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(map_partition, schema)


def _split_skewed_ranges(df: DataFrame) -> DataFrame:
    """Add a `slice` column that splits turn ranges skewed by null or duplicate turn numbers into even buckets."""
    key = xxhash64("conv_id", "stretch")
    skewed_keys = list(hot_keys(df.select(key.alias("key")), "key"))
    non_skewed_df = df.where(~key.isin(skewed_keys)).selectExpr("*", "0 AS slice")
    if not skewed_keys:
        return non_skewed_df
    skewed_df = df.where(key.isin(skewed_keys)).selectExpr(
        "*", "monotonically_increasing_id() AS copy"
    )
    return non_skewed_df.union(
        with_range_buckets(
            skewed_df, ["conv_id", "stretch", "turn", "role", "text", "copy"]
        ).drop("copy")
    )


def format_conversations(
    turns: DataFrame, template: Template, part_turns: int = 256
) -> DataFrame:
    """Render each conversation from its (`conv_id`, `turn`, `role`, `text`) rows, ordered by `turn`.

    Each range of `part_turns` turn numbers is rendered as a separate part, so no task has to hold an unbounded
    conversation in memory; most fit in one part. Returns one row per part with `conv_id`, `first_turn` (the number
    of preceding rows), `n_turns`, `total_turns`, `text` and `loss_spans` (in code points). Concatenating the texts
    in `first_turn` order gives the full conversation.

    A null role or text is treated as empty, and null turns sort last. Ties are broken by role and then text, and
    duplicate rows are all rendered. Ranges skewed by null or duplicate turns are also split across tasks. Rows with
    a null `conv_id` are dropped, other columns are ignored, and empty input produces no parts.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive.")
    df = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(turn DIV {part_turns}, {2**63 - 1}) AS stretch",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    df = _split_skewed_ranges(df)
    group_keys = ["conv_id", "stretch", "slice"]
    offsets_df = df.groupBy(*group_keys).agg(
        *named_columns(
            earlier="sum(count(*)) OVER (PARTITION BY conv_id ORDER BY stretch, slice) - count(*)",
            total="sum(count(*)) OVER (PARTITION BY conv_id)",
        )
    )
    local_index = "row_number() OVER (PARTITION BY conv_id, stretch, slice ORDER BY turn NULLS LAST, role, text) - 1"
    indexed_df = df.join(offsets_df, group_keys).selectExpr(
        *group_keys, f"earlier + {local_index} AS position", "total", "role", "text"
    )

    def render_parts(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, *_), group_rows in groupby(sorted_rows, itemgetter(*group_keys)):
            for messages in batched(group_rows, part_turns):
                first_turn = messages[0]["position"]
                total_turns = messages[0]["total"]
                rendered = template.render(messages, first_turn, total_turns)
                yield conv_id, first_turn, len(
                    messages
                ), total_turns, rendered.text, rendered.spans

    return _map_rows(indexed_df, render_parts, _PART_SCHEMA)


def _compute_digests(parts: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in conv_parts:
            for role, text in _TAGGED_TURN.findall(part["text"]):
                turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(part["text"])
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Parse text rendered with TURN_TAGS and return digests of each conversation's turns and loss spans.

    The digests match those of the input only if no message has injected or hidden a turn. SHA-256 is sequential,
    so a multi-part conversation streams through a single task, one part at a time. Single-part conversations are
    processed without a shuffle.
    """
    single_part_df = parts.where("n_turns = total_turns")
    multi_part_df = (
        parts.where("n_turns < total_turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return _map_rows(single_part_df, _compute_digests, _DIGEST_SCHEMA).union(
        _map_rows(multi_part_df, _compute_digests, _DIGEST_SCHEMA)
    )
