"""Format conversation turns as training text with a loss mask.

Each batch of sorted turns is assembled column-wise: offsets are computed from the segment lengths,
then markers, roles and texts are scattered to those offsets in one preallocated Arrow buffer.

The input columns are `conv_id`, `turn`, `role` and `text`; others are ignored. A null role or text
is treated as empty. Turns are sorted by number (nulls last), then by role and text, and duplicate
rows are kept as separate turns. All rows with a null `conv_id` form a single conversation.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.columns import ascending
from plumeline.llm.batches import arrow_schema, to_record_batches, text_slices
from plumeline.llm.ragged import bytes_of, lengths_to_offsets, concat_ranges
from plumeline.operators.relational import broadcast_if_small, join_null_safe
from plumeline.scratch import materialize

PARTS_SCHEMA = """conv_id long, section long, part int, text string,
    loss_spans array<struct<start: long, end: long>>"""
DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `turn_start`, role, `role_end`, text, `turn_end`.

    The control strings are these markers plus the `reserved` strings from other templates. Inside
    a role or text, each is escaped by inserting a backslash after its first character, even if
    backslashes are already there. Nothing else changes, so escaping is reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            prefix_conflicts = (
                sum(other.startswith(control) for other in self.controls) - 1
            )
            if (
                len(control) < 2
                or control[0] == "\\"
                or special_chars & set(control[1:])
                or prefix_conflicts
            ):
                raise ValueError(
                    f"the control string {control!r} can't be escaped unambiguously"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        for head, tails in self._by_head():
            texts = pc.replace_substring_regex(
                texts, rf"({head})(\\*(?:{tails}))", r"\1\\\2"
            )
        return texts

    def unescape(self, text: Column) -> Column:
        for head, tails in self._by_head():
            text = F.regexp_replace(text, rf"({head})\\(\\*(?:{tails}))", "$1$2")
        return text

    def _by_head(self) -> Iterator[tuple[str, str]]:
        """Group control strings by first character, yielding regexes for it and its suffixes."""
        for head, controls in groupby(sorted(self.controls), itemgetter(0)):
            yield re.escape(head), "|".join(
                re.escape(control[1:]) for control in controls
            )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Format each conversation as `text`, with `loss_spans` marking the trained role's texts.

    Spans are zero-based, end-exclusive code point offsets. A typical conversation produces one row.
    Longer ones are split at turn boundaries so that no task or row has to hold all of one:
    `section` is the turn number divided by `part_turns`, and `part` indexes each group of that many
    rows within a section. Concatenating the texts in that order (nulls last) gives the full
    conversation.
    """
    normalised_df = turns_df.select(
        F.col("conv_id").cast("long"),
        _section_index(part_turns).alias("section"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    numbered_df = normalised_df.withColumn(
        "place", F.row_number().over(section_window) - 1
    ).select(
        "conv_id",
        "section",
        F.floor(F.col("place") / part_turns).cast("int").alias("part"),
        (F.col("place") % part_turns == 0).alias("opens"),
        "role",
        "text",
    )
    return numbered_df.mapInArrow(partial(_format_partition, template), PARTS_SCHEMA)


def parse_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows, adding unescaped `turns` (`role`, `text`) and `loss_texts` columns."""

    def parse_turn(block: Column) -> Column:
        body = F.substr(block, F.lit(len(template.turn_start) + 1))
        return F.struct(
            template.unescape(F.substring_index(body, template.role_end, 1)).alias(
                "role"
            ),
            template.unescape(F.substring_index(body, template.role_end, -1)).alias(
                "text"
            ),
        )

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    blocks = F.array_remove(F.split("text", re.escape(template.turn_end)), "")
    return parts_df.withColumns(
        {
            "turns": F.transform(blocks, parse_turn),
            "loss_texts": F.transform("loss_spans", extract_loss_text),
        }
    )


def conversation_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Format and re-parse the conversations, returning one row of checksums for each.

    `turns_sha256` hashes role, newline, text and newline for all `n_turns` turns. `loss_sha256`
    hashes the `loss_chars` code points selected by the loss mask. `formatted_chars` is the length
    of the formatted text. Hashing is sequential, so the parts of a long conversation are streamed
    through a single task; other conversations are hashed without a further shuffle.
    """
    long_ids_df = (
        turns_df.filter(~_section_index(part_turns).eqNullSafe(0))
        .select("conv_id")
        .distinct()
    )
    long_ids_df = materialize(long_ids_df)
    long_ids_df = broadcast_if_small(long_ids_df, long_ids_df.count())
    turns_df = turns_df.select("conv_id", "turn", "role", "text")
    short_parts_df, long_parts_df = (
        format_conversations(
            join_null_safe(turns_df, long_ids_df, ["conv_id"], how),
            template,
            part_turns,
        )
        for how in ("anti", "semi")
    )
    repartitioned_df = long_parts_df.repartition("conv_id")
    repartitioned_df = repartitioned_df.sortWithinPartitions(
        *ascending(["conv_id", "section", "part"])
    )

    def hash_conversations(parts_df: DataFrame) -> DataFrame:
        lines = F.transform(
            "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
        )
        parsed_df = parse_conversations(parts_df, template).select(
            "conv_id",
            F.size("turns").alias("n_turns"),
            F.array_join(lines, "").alias("text"),
            F.array_join("loss_texts", "").alias("loss"),
            F.length("text").alias("length"),
        )
        output_schema = arrow_schema(DIGESTS_SCHEMA)
        return parsed_df.mapInArrow(
            lambda batches: to_record_batches(_compute_digests(batches), output_schema),
            DIGESTS_SCHEMA,
        )

    return hash_conversations(short_parts_df).union(
        hash_conversations(repartitioned_df)
    )


def _section_index(part_turns: int) -> Column:
    return F.floor(F.col("turn") / part_turns)


def _format_partition(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Format slices of sorted turns, buffering each slice's last part until it is complete."""
    pending = []
    for turns in text_slices(batches):
        part_starts = pc.indices_nonzero(turns["opens"]).to_numpy()
        last_part_start = int(part_starts[-1]) if len(part_starts) else None
        if last_part_start or (last_part_start == 0 and pending):
            yield _assemble_parts(
                template, pa.concat_batches([*pending, turns[:last_part_start]])
            )
            pending = []
        pending.append(turns[last_part_start:])
    if pending:
        yield _assemble_parts(template, pa.concat_batches(pending))


def _assemble_parts(template: ChatTemplate, turns: pa.RecordBatch) -> pa.RecordBatch:
    def repeat_marker(text: str) -> pa.Array:
        return pa.repeat(text, len(turns))

    segments = [
        repeat_marker(template.turn_start),
        template.escape(turns["role"]),
        repeat_marker(template.role_end),
        template.escape(turns["text"]),
        repeat_marker(template.turn_end),
    ]
    lengths, starts = _segment_layout(
        [pc.binary_length(segment) for segment in segments]
    )
    buffer = pa.allocate_buffer(int(lengths.sum()))
    output = np.frombuffer(buffer, np.uint8)
    for column, segment in enumerate(segments):
        output[concat_ranges(starts[:, column], lengths[:, column])] = bytes_of(segment)

    is_part_start = turns["opens"].to_numpy(zero_copy_only=False)
    part_starts = np.flatnonzero(is_part_start)
    offsets = np.append(starts[part_starts, 0], buffer.size)
    texts = pa.LargeStringArray.from_buffers(
        len(part_starts), pa.py_buffer(offsets), buffer
    )

    lengths, starts = _segment_layout([pc.utf8_length(segment) for segment in segments])
    starts -= starts[part_starts, 0][np.cumsum(is_part_start) - 1, None]
    is_trained_role = pc.equal(turns["role"], template.trained_role).to_numpy(
        zero_copy_only=False
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_trained_role, 3], starts[is_trained_role, 4]], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained_role)[np.append(part_starts, len(turns))], spans
    )
    parts = turns.select(["conv_id", "section", "part"]).take(part_starts)
    return parts.append_column("text", texts.cast(pa.string())).append_column(
        "loss_spans", spans
    )


def _segment_layout(lengths: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and start offsets of concatenated segments, indexed by [turn, segment]."""
    length_matrix = np.column_stack(lengths).astype(np.int64)
    return length_matrix, lengths_to_offsets(length_matrix.ravel())[:-1].reshape(
        length_matrix.shape
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (
        row
        for batch in text_slices(batches)
        for row in zip(*batch.to_pydict().values())
    )
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, turn_count, text, loss_text, length in parts:
            turns_hash.update(text.encode())
            loss_hash.update(loss_text.encode())
            n_turns += turn_count
            loss_chars += len(loss_text)
            formatted_chars += length
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
