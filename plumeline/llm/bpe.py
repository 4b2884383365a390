"""Byte-level BPE encoding and decoding of whole texts.

A regex pre-tokenizes each text into pieces, which are BPE-encoded independently. Long texts are
split into overlapping chunks that are pre-tokenized in parallel. A chunk may start mid-piece, but
once it shares a boundary with the previous chunk, all later boundaries are correct, so the two are
merged at that point before the pieces are encoded. The result is identical to encoding the text in
a single pass. Texts that fit in one chunk skip both the chunk merge and the shuffle.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_texts, text_slices, with_computed_columns
from plumeline.llm.ragged import lengths_to_offsets

# Pre-tokenization regex for the standard 50,000-token byte-level vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of trailing piece boundaries that can shift when a text is truncated.
UNSTABLE_BOUNDARIES = 2
# Per-task memory budget for the piece-to-tokens cache, and Python's overhead per entry.
CACHE_BYTES, ENTRY_BYTES = 64 << 20, 128

ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
DECODED_SCHEMA = "decoded binary"
TEXT_KEY = ("doc_id", "fingerprint")


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern.

    The pattern must match every character and must not use lookbehinds or capturing groups.
    """

    ranks: dict[bytes, int]
    pattern: str = PRETOKENIZE_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = PRETOKENIZE_PATTERN) -> "Vocabulary":
        """Read a `.tiktoken` file. The file only needs to exist on the calling machine."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into pieces exactly as tiktoken does.

    tiktoken may use an older Unicode version than the `regex` module, in which case it treats
    newer letters and digits as symbols. `too_new` matches those characters.
    """

    pattern: regex.Pattern
    too_new: re.Pattern

    @classmethod
    def of(cls, pattern: str) -> PreTokenizer:
        unknown_ranges = _chars_unknown_to_tiktoken()
        # Check the overall range first: it rejects most characters faster than the full class.
        too_new = (
            f"[{unknown_ranges[0]}-{unknown_ranges[-1]}](?<=[{unknown_ranges}])"
            if unknown_ranges
            else "(?!)"
        )
        return cls(regex.compile(pattern), re.compile(too_new))

    def pieces(self, text: str) -> list[str]:
        masked, n_replaced = self.too_new.subn("\ufffd", text)
        # Releasing the GIL for every match would cost more than the match itself.
        matches = self.pattern.findall(masked, concurrent=False)
        return (
            _split_at_boundaries(text, [0, *accumulate(map(len, matches))])
            if n_replaced
            else matches
        )

    def lengths(self, text: str) -> np.ndarray:
        return np.fromiter(map(len, self.pieces(text)), np.int32)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    decode: bool = False,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, including duplicates and rows with a null id.

    Null or empty texts produce no tokens. Special tokens are encoded as ordinary text. Each chunk
    has `chunk_chars` characters plus the next `overlap`; neither affects the result. `decode` adds
    the same column as `decode_tokens`, without a second Python worker per task.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    token_table = (
        _broadcast_token_table(docs.sparkSession, vocabulary) if decode else None
    )
    splitter = PreTokenizer.of(vocabulary.pattern)

    def apply_encoder(
        df: DataFrame, encode: Callable[..., Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in encode(ranks, splitter, batches):
                if decode:
                    batch = batch.append_column(
                        "decoded", _decode(token_table, batch["token_ids"])
                    )
                yield batch

        return df.mapInArrow(
            process_batches,
            f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}" if decode else ENCODED_SCHEMA,
        )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_long = F.octet_length("text") > chunk_chars + overlap
    short_encoded_df = apply_encoder(texts_df.filter(~is_long), _encode_whole_texts)

    chunk_schema = "doc_id long, fingerprint binary, start long, text string"
    chunks_df = map_texts(
        texts_df.filter(is_long),
        partial(_chunk_texts, chunk_chars, overlap),
        chunk_schema,
    )
    # The aggregation distributes chunks across the cluster and deduplicates those of repeated rows.
    chunks_df = chunks_df.groupBy(*chunks_df.columns).count()
    chunk_schema += ", count long, lengths array<int>"
    pretokenized_df = map_texts(
        chunks_df, partial(_pretokenize_chunks, splitter), chunk_schema
    )
    sorted_df = pretokenized_df.repartition(*TEXT_KEY).sortWithinPartitions(
        *TEXT_KEY, "start"
    )
    return short_encoded_df.union(apply_encoder(sorted_df, _encode_chunked_texts))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the concatenated bytes of each row's `token_ids`.

    The result may not be valid UTF-8. It is null if the list is null or contains an unknown id.
    """
    token_table = _broadcast_token_table(df.sparkSession, vocabulary)
    return with_computed_columns(
        df,
        "token_ids",
        lambda ids: {"decoded": _decode(token_table, ids)},
        DECODED_SCHEMA,
    )


def merge_chunks(
    chunks: Iterable[tuple[int, str, Sequence[int]]], splitter: PreTokenizer
) -> Iterator[list[str]]:
    """Merge overlapping (start, text, piece lengths) chunks, yielding lists of pieces in order."""
    buffer_start, buffer, bounds = 0, "", [0]
    for start, text, lengths in chunks:
        chunk_bounds, offset = (
            lengths_to_offsets(lengths).tolist(),
            start - buffer_start,
        )
        stable_bounds = bounds[: max(len(bounds) - 1 - UNSTABLE_BOUNDARIES, 1)]
        overlap_bounds = {
            bound - offset
            for bound in stable_bounds[bisect_left(stable_bounds, offset) :]
        }
        shared_bound = min(overlap_bounds.intersection(chunk_bounds), default=None)
        if shared_bound is None:
            # A piece spans the entire overlap, so re-split from the last stable boundary.
            yield _split_at_boundaries(buffer, stable_bounds)
            buffer_start = buffer_start + stable_bounds[-1]
            buffer = buffer[stable_bounds[-1] :] + text[len(buffer) - offset :]
            bounds = lengths_to_offsets(splitter.lengths(buffer)).tolist()
        else:
            yield _split_at_boundaries(
                buffer,
                stable_bounds[: bisect_left(stable_bounds, shared_bound + offset) + 1],
            )
            buffer_start = start
            buffer = text
            bounds = chunk_bounds[bisect_left(chunk_bounds, shared_bound) :]
    yield _split_at_boundaries(buffer, bounds)


class _PieceEncoder:
    """Encodes pieces as packed token ids, caching each piece's BPE result on first use."""

    def __init__(self, ranks: Broadcast):
        self._ranks, self._merger = ranks, None
        self._known = cache(self._merge)
        self._cached_bytes = 0

    def encode(self, pieces: Iterable[str]) -> bytes:
        if self._cached_bytes > CACHE_BYTES:
            self.close()
        return b"".join(map(self._known, pieces))

    def close(self) -> None:
        """Free the cache and the merge table. Both are rebuilt lazily."""
        self._known.cache_clear()
        self._merger, self._cached_bytes = None, 0

    def _merge(self, piece: str) -> bytes:
        self._merger = self._merger or tiktoken.Encoding(
            "piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )
        ids = array("i", self._merger.encode_ordinary(piece)).tobytes()
        self._cached_bytes += ENTRY_BYTES + len(piece) + len(ids)
        return ids


def _encode_whole_texts(
    ranks: Broadcast, splitter: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(_PieceEncoder(ranks)) as encoder:
        for docs in text_slices(batches):
            pieces = map(splitter.pieces, docs["text"].to_pylist())
            yield _build_encoded_batch(
                docs["doc_id"], list(map(encoder.encode, pieces))
            )


def _encode_chunked_texts(
    ranks: Broadcast, splitter: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_keyed_chunks() -> Iterator[tuple]:
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in (*TEXT_KEY, "count")))
            chunks = zip(batch["start"], batch["text"], batch["lengths"])
            for key, (start, text, lengths) in zip(keys, chunks):
                yield key, (start.as_py(), text.as_py(), lengths.values.to_numpy())

    with closing(_PieceEncoder(ranks)) as encoder:
        for (doc_id, _, row_count), chunks in groupby(
            iter_keyed_chunks(), itemgetter(0)
        ):
            packed_ids = b"".join(
                map(encoder.encode, merge_chunks(map(itemgetter(1), chunks), splitter))
            )
            yield from repeat(
                _build_encoded_batch(pa.array([doc_id], pa.int64()), [packed_ids]),
                row_count,
            )


def _build_encoded_batch(
    doc_ids: pa.Array, packed_ids: Sequence[bytes]
) -> pa.RecordBatch:
    offsets = lengths_to_offsets([len(ids) // 4 for ids in packed_ids])
    token_ids = pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_ids), np.int32)
    )
    return pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})


def _chunk_texts(chunk_chars: int, overlap: int, docs: pa.RecordBatch) -> Columns:
    chunks = []
    for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
        fingerprint = xxhash.xxh3_128_digest(text.encode())
        for start in range(0, max(len(text) - overlap, 1), chunk_chars):
            chunks.append(
                (
                    doc_id,
                    fingerprint,
                    start,
                    text[start : start + chunk_chars + overlap],
                )
            )
    return dict(zip((*TEXT_KEY, "start", "text"), map(list, zip(*chunks))))


def _pretokenize_chunks(splitter: PreTokenizer, chunks: pa.RecordBatch) -> Columns:
    lengths = [splitter.lengths(text) for text in chunks["text"].to_pylist()]
    return dict(zip(chunks.schema.names, chunks.columns)) | {"lengths": lengths}


def _chars_unknown_to_tiktoken() -> str:
    """Return character ranges for the letters and digits that tiktoken doesn't classify as such."""
    alnum_pattern = r"[\p{L}\p{N}]"
    alnum_chars = regex.findall(
        alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unknown = set(
        map(
            ord,
            set(alnum_chars)
            - set(encoding.decode(encoding.encode_ordinary("".join(alnum_chars)))),
        )
    )
    starts, ends = (
        sorted(code_point for code_point in unknown if code_point + step not in unknown)
        for step in (-1, 1)
    )
    return "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))


def _split_at_boundaries(text: str, bounds: Sequence[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(bounds)]


def _broadcast_token_table(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the id-to-bytes lookup table, with a trailing null entry for out-of-range ids."""
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())
    return spark.sparkContext.broadcast(tokens)


def _decode(token_table: Broadcast, token_ids: pa.Array) -> pa.Array:
    tokens = token_table.value
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        np.where((flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1)
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes), pa.scalar(b"")
    )
    return pc.if_else(token_ids.is_valid(), decoded, None)
