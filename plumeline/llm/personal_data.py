"""Detect and redact personal data (PII) and credentials.

A single Aho-Corasick pass over each text finds the anchors for all PII kinds: at-signs, digits, URL
schemes and keywords. At each anchor, a small parser from `pii_parsers` finds the boundaries of the
value and validates it. No text is shuffled, and the runtime is linear in the text length.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from plumeline.llm.batches import Columns, with_computed_columns
from plumeline.llm.pii_parsers import KINDS, PARSERS

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Add a `spans` column of (`kind`, `start`, `end`), sorted in `KINDS` order and then by start.

    Offsets are 0-based code points, and `end` is exclusive. Spans of different kinds may overlap.
    A null or empty text has no spans.
    """
    return with_computed_columns(
        docs,
        "text",
        partial(_find_spans_batch, build_anchor_automaton(kinds)),
        SPANS_SCHEMA,
    )


def redact_personal_data(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and take the kind of the first. A null text stays null. `text`
    becomes the last column.
    """
    return with_computed_columns(
        docs,
        "text",
        partial(_redact_batch, build_anchor_automaton(kinds)),
        "text string",
    )


def build_anchor_automaton(kinds: Sequence[str] = KINDS) -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of its parsers."""
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"choose kinds from {', '.join(KINDS)}, got {list(kinds)}")
    parser_ids_by_anchor = defaultdict(list)
    for parser_id, parser in enumerate(PARSERS):
        for anchor in parser.anchors if parser.kind in kinds else ():
            for case_variant in {
                anchor,
                anchor.upper(),
                anchor.capitalize(),
                anchor.title(),
            }:
                parser_ids_by_anchor[case_variant].append(parser_id)
    automaton = ahocorasick.Automaton()
    for anchor, parser_ids in parser_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_ids))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Find PII spans left to right. A parser never retries text it has consumed, valid or not."""
    cursors, spans = [0] * len(PARSERS), set()
    for last_index, (length, parser_ids) in automaton.iter(text):
        anchor_start = last_index + 1 - length
        for parser_id in parser_ids:
            if anchor_start >= cursors[parser_id]:
                parser = PARSERS[parser_id]
                if result := parser.read(
                    text, cursors[parser_id], anchor_start, last_index + 1
                ):
                    start, cursors[parser_id], is_valid = result
                    if is_valid:
                        spans.add((KINDS.index(parser.kind), start, cursors[parser_id]))
    # Deduplicate identical ranges, keeping the earlier kind because it is more specific.
    kind_by_bounds = {}
    for kind_index, start, end in sorted(spans):
        kind_by_bounds.setdefault((start, end), KINDS[kind_index])
    return [(kind, *bounds) for bounds, kind in kind_by_bounds.items()]


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_spans_batch(automaton: ahocorasick.Automaton, texts: pa.Array) -> Columns:
    return {"spans": [find_spans(text or "", automaton) for text in texts.to_pylist()]}


def _redact_batch(automaton: ahocorasick.Automaton, texts: pa.Array) -> Columns:
    redacted = [
        text and redact_spans(text, find_spans(text, automaton))
        for text in texts.to_pylist()
    ]
    return {"text": redacted}
