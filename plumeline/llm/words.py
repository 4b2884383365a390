"""Batch word tokenisation, with word and shingle hashing."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plumeline.llm.ragged import lengths_to_offsets, concat_ranges

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, dictionary-encoded against a shared vocabulary.

    The word IDs of text `i` are `ids[offsets[i]:offsets[i + 1]]`. Per-word computations run once
    per vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace. A null text yields no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        non_empty = ids != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            ids[non_empty],
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    def rewritten(self, rewrite: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply `rewrite` to the vocabulary and retokenise. Each word maps to zero or more words."""
        replacements = Words.of(rewrite(self.vocabulary))
        counts = replacements.counts[self.ids]
        ids = replacements.ids[concat_ranges(replacements.offsets[self.ids], counts)]
        return Words(
            replacements.vocabulary, ids, lengths_to_offsets(counts)[self.offsets]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all `width`-word shingles, and per-text offsets into them.

        A text shorter than `width` yields one shingle, and a text with no words yields none.
        """
        counts = self.counts
        padded_offsets = lengths_to_offsets(counts + width)
        padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()[
            self.ids
        ]
        shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            shingle_hashes = mix64(
                shingle_hashes + padded_hashes[shift : shift + len(shingle_hashes)]
            )
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return shingle_hashes[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ], lengths_to_offsets(shingle_counts)

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        hashes, offsets = self.shingles(width)
        return [
            distinct(hashes[start:end]) for start, end in pairwise(offsets.tolist())
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
