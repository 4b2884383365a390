"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, character n-grams and word bigrams are hashed into a single embedding table. A word vector
is the mean of the word's own embedding and its n-gram embeddings. A document vector is the mean of
its word vectors, bigram embeddings and the EOS embedding. A softmax layer maps it to label
probabilities. Case and punctuation are preserved because they help distinguish prose from junk.

The table is trained by stochastic gradient descent (SGD) on a bounded sample. Scoring is a single
pass over the texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, slices, with_computed_columns
from plumeline.llm.examples import labelled_examples
from plumeline.llm.ragged import bytes_of, lengths_to_offsets, concat_ranges, row_sums
from plumeline.llm.words import Words, mix64
from plumeline.operators.relational import create_local_df

NGRAM_LENGTHS = (2, 3, 4)
EOS_TOKEN = 0

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and the matrix that maps a document vector to two logits."""

    vectors: np.ndarray
    output: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_characters: int = 24_000_000,
    num_buckets: int = 1 << 18,
    embedding_dim: int = 8,
    steps: int = 20_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train on documents that `labels` (`doc_id`, `label`) marks as good (1) or bad (0).

    The sample is capped at `max_examples` untruncated texts and `max_characters` in total. Each of
    the `steps` SGD updates uses one example, with the rate decaying linearly from `learning_rate`
    to 0. If there are no examples, every score is 0.5.
    """
    examples = _collect_within_budget(
        labelled_examples(docs, labels, max_examples), max_characters
    )
    texts = examples["text"].combine_chunks()
    targets = np.eye(2)[examples["label"].to_numpy()]
    bags = [
        bag
        for batch in slices(texts)
        for bag in _Features.of(texts[batch], num_buckets).bags()
    ]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((num_buckets, embedding_dim), np.float32)
    output = rng.normal(size=(embedding_dim, 2)).astype(np.float32)
    order = np.resize(rng.permutation(len(bags)), steps if bags else 0)
    for example_index, lr in zip(
        order, np.linspace(learning_rate, 0, steps, endpoint=False)
    ):
        bucket_ids, bucket_weights = bags[example_index]
        bag_embeddings = embeddings.take(bucket_ids, axis=0)
        hidden = bucket_weights @ bag_embeddings
        error = (lr * (targets[example_index] - _softmax(hidden @ output))).astype(
            np.float32
        )
        embeddings[bucket_ids] = bag_embeddings + np.outer(
            bucket_weights, output @ error
        )
        output += np.outer(hidden, error)
    return QualityModel(embeddings, output)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1. Null or empty texts use only the EOS token."""
    # Averaging commutes with the output layer, so only two logits per bucket need broadcasting.
    logits = docs.sparkSession.sparkContext.broadcast(model.vectors @ model.output)
    return with_computed_columns(docs, "text", partial(_score, logits), "score double")


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch: `subwords` per vocabulary word, `pairs` (bigrams) per token."""

    words: Words
    subwords: np.ndarray
    subword_offsets: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> "_Features":
        def to_bucket(hashes: np.ndarray) -> np.ndarray:
            return (hashes % np.uint64(num_buckets - 1)).astype(np.int32) + 1

        words = Words.of(texts)
        hashes = words.hashes()
        subwords, offsets = _subword_hashes(words.vocabulary, hashes)
        token_hashes = hashes[words.ids]
        prev_hashes = np.roll(token_hashes, 1)
        prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
        # Hashing the difference puts every repeated-word bigram in the same bucket.
        return cls(
            words,
            to_bucket(subwords),
            offsets,
            to_bucket(mix64(token_hashes - prev_hashes)),
        )

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of `table` over each document's features."""
        sizes = np.diff(self.subword_offsets)[:, None]
        word_vectors = (
            row_sums(table.take(self.subwords, axis=0), self.subword_offsets) / sizes
        )
        token_vectors = word_vectors.take(self.words.ids, axis=0) + table.take(
            self.pairs, axis=0
        )
        sums = row_sums(token_vectors, self.words.offsets) + table[EOS_TOKEN]
        return sums / (2 * self.words.counts[:, None] + 1)

    def bags(self) -> Iterator[FeatureBag]:
        """Yield each document's distinct bucket ids and their mean-pooling weights."""
        sizes = np.diff(self.subword_offsets)
        for start, end in pairwise(self.words.offsets):
            ids, counts = np.unique(self.words.ids[start:end], return_counts=True)
            subwords = self.subwords[
                concat_ranges(self.subword_offsets[ids], sizes[ids])
            ]
            features = np.concatenate([subwords, self.pairs[start:end], [EOS_TOKEN]])
            weights = np.ones(len(features))
            weights[: len(subwords)] = np.repeat(counts / sizes[ids], sizes[ids])
            bucket_ids, inverse = np.unique(features, return_inverse=True)
            bucket_weights = np.bincount(inverse, weights) / weights.sum()
            yield bucket_ids.astype(np.int32), bucket_weights.astype(np.float32)


def _subword_hashes(
    vocabulary: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash followed by its boundary-padded n-gram hashes, plus word offsets."""
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    utf32_bytes = bytes_of(vocabulary).tobytes().decode().encode("utf-32-le")
    starts = lengths_to_offsets(lengths + 2)
    padded = np.full(starts[-1] + max(NGRAM_LENGTHS), ord(" "), np.uint64)
    padded[concat_ranges(starts[:-1] + 1, lengths)] = np.frombuffer(
        utf32_bytes, np.uint32
    )

    counts = {length: np.maximum(lengths + 3 - length, 0) for length in NGRAM_LENGTHS}
    offsets = lengths_to_offsets(1 + sum(counts.values()))
    subwords = np.empty(offsets[-1], np.uint64)
    subwords[offsets[:-1]] = hashes
    write_pos = offsets[:-1] + 1
    ngrams = np.zeros(starts[-1], np.uint64)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        ngrams = mix64(ngrams + padded[length - 1 : length - 1 + len(ngrams)])
        if length in counts:
            subwords[concat_ranges(write_pos, counts[length])] = ngrams[
                concat_ranges(starts[:-1], counts[length])
            ]
            write_pos = write_pos + counts[length]
    return subwords, offsets


def _collect_within_budget(examples: DataFrame, char_budget: int) -> pa.Table:
    """Collect examples in random (`draw`) order, skipping any that exceed the remaining budget."""
    selected_keys = []
    for sample_key, length in sorted(
        examples.select("draw", F.length("text")).collect()
    ):
        if length <= char_budget:
            char_budget -= length
            selected_keys.append((sample_key,))
    selected_df = F.broadcast(
        create_local_df(examples.sparkSession, selected_keys, "draw long")
    )
    return examples.join(selected_df, "draw").toArrow().sort_by("draw")


def _score(logits: Broadcast, texts: pa.Array) -> Columns:
    return {
        "score": _softmax(_Features.of(texts, len(logits.value)).means(logits.value))[
            :, 1
        ]
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
