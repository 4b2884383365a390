"""Find candidate pairs of similar sets with a MinHash LSH forest (Bawa et al., 2005).

Each tree is the table sorted by one band of the signatures, so that rows with a long common prefix
are adjacent. Each row uses the longest prefix that it shares with `NUM_NEIGHBOURS` others: short in
sparse regions, long in dense ones. Its candidates are the nearest rows with that prefix whose
sketches of the full signature are similar enough.

Rows that share the minimum-length prefix form a bucket. In a bucket of more than `NUM_NEIGHBOURS`
rows, not all pairs are compared, so none can be ruled out and all its rows are chained together as
candidates. The work per row is constant, and range partitioning splits dense regions like any
other, which avoids skew.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, arrow_schema
from plumeline.llm.ragged import bytes_of, lengths_to_offsets
from plumeline.llm.words import distinct, mix64
from plumeline.operators.components import min_connected_nodes
from plumeline.operators.relational import broadcast_if_small, join_summary
from plumeline.scratch import materialize, materialize_and_count

# A signature has one byte per hash function. A sketch keeps two bits of each byte.
NUM_HASHES = 192
MAX_DEPTH = 15
NUM_NEIGHBOURS = 8

TREE_ROW_SCHEMA = "node long, size long, key binary, sketch binary"
TRAVERSAL_SCHEMA = f"{TREE_ROW_SCHEMA}, other long, depth long"


def compute_signatures(hash_sets: Sequence[np.ndarray]) -> Columns:
    """Compute the MinHash `signature` and `sketch` of each set of 64-bit hashes."""
    sizes = np.array([len(hashes) for hashes in hash_sets])
    values = np.concatenate(hash_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    factors = (
        mix64(mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64))).astype(np.uint32)
        | 1
    )
    min_hashes = np.zeros((NUM_HASHES, len(hash_sets)), np.uint64)
    min_hashes[:, sizes > 0] = [
        np.minimum.reduceat(values * factor, starts) for factor in factors
    ]
    signatures = mix64(min_hashes.T).astype(np.uint8)
    sketches = sum((signatures[:, offset::4] & 3) << 2 * offset for offset in range(4))
    return {
        "signature": [row.tobytes() for row in signatures],
        "sketch": [row.tobytes() for row in sketches],
    }


@dataclass(frozen=True)
class Forest:
    """An LSH forest in which candidates share a `min_depth`-byte prefix in one of `trees`.

    Unless their bucket is oversized, their sketches also differ in at most `max_differences`
    positions.
    """

    trees: int
    min_depth: int
    max_differences: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Forest":
        """Return the deepest forest that meets `miss_rate` at a Jaccard similarity threshold.

        A pair exactly at the threshold shares no prefix with probability at most `miss_rate`, and
        the same bound applies to the sketch filter. More similar pairs are missed far less often.
        """
        if not 0.1 <= similarity <= 1:
            raise ValueError(f"the similarity must be from 0.1 to 1, got {similarity}")
        valid_configs = (
            (trees, depth)
            for depth in range(MAX_DEPTH, 0, -1)
            for trees in range(1, NUM_HASHES // depth + 1)
            if (1 - similarity**depth) ** trees <= miss_rate
        )
        mismatch_prob = 0.75 * (1 - similarity)
        mismatch_cdf = accumulate(
            math.comb(NUM_HASHES, mismatches)
            * mismatch_prob**mismatches
            * (1 - mismatch_prob) ** (NUM_HASHES - mismatches)
            for mismatches in range(NUM_HASHES)
        )
        max_differences = sum(
            probability < 1 - miss_rate for probability in mismatch_cdf
        )
        return cls(*next(valid_configs, (NUM_HASHES, 1)), max_differences)

    def with_company(self, signatures: DataFrame) -> DataFrame:
        """Materialize the rows that share a `min_depth`-byte prefix with another row in any tree.

        Only these rows can have candidates. Most rows have no collision in any tree, and can be
        filtered out using just their prefix hashes.
        """
        hashes = F.array(*map(F.xxhash64, self._keys(self.min_depth)))
        prefixes = signatures.select("node", F.explode(hashes).alias("prefix"))
        shared_prefixes = prefixes.groupBy("prefix").count().filter(F.col("count") > 1)
        nodes = (
            join_summary(prefixes, shared_prefixes, ["prefix"], "semi")
            .select("node")
            .distinct()
        )
        nodes = broadcast_if_small(*materialize_and_count(nodes))
        return materialize(signatures.join(nodes, "node", "semi"))

    def candidate_links(self, signatures: DataFrame) -> DataFrame:
        """Return (`node`, `other`) edges with the same connectivity as all candidate pairs.

        `signatures` has `node`, `size`, `signature` and `sketch`. Each row with a candidate appears
        as the `node` of at least one edge, with its `size`. The sum of `depth` per node measures
        centrality: it is highest for the row at the centre of a dense cluster.
        """
        keys = F.explode(F.array(*self._keys(MAX_DEPTH))).alias("key")
        rows = signatures.select("node", "size", keys, "sketch")
        first_pass = self._walk(rows.repartitionByRange("key", "node"))
        # A second pass compares the few rows at partition boundaries with their neighbours.
        boundary_rows = first_pass.filter(F.isnull("other")).select(*rows.columns)
        second_pass = self._walk(boundary_rows.repartition(F.substring("key", 1, 1)))
        edges = first_pass.union(second_pass).filter(F.isnotnull("other"))
        return edges.select("node", "other", "size", "depth")

    def _keys(self, depth: int) -> list[Column]:
        """Build each tree's sort key: its index, then the first `depth` bytes of its band."""
        wrapped = F.concat("signature", F.substring("signature", 1, MAX_DEPTH))
        return [
            F.concat(
                F.lit(bytes([tree])), wrapped.substr(tree * self.min_depth + 1, depth)
            )
            for tree in range(self.trees)
        ]

    def _walk(self, rows: DataFrame) -> DataFrame:
        """Return the edges in each sorted partition, plus its boundary rows with a null `other`."""
        schema = arrow_schema(TRAVERSAL_SCHEMA)

        def pad_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
            nulls = {field.name: pa.nulls(len(batch), field.type) for field in schema}
            columns = dict(zip(batch.schema.names, batch.columns))
            return pa.RecordBatch.from_pydict(nulls | columns, schema)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            carryover, rows_seen = [], 0
            for batch in batches:
                yield pad_to_schema(batch[: max(NUM_NEIGHBOURS - rows_seen, 0)])
                rows_seen += len(batch)
                combined = pa.concat_batches([*carryover, batch])
                yield pad_to_schema(self._links_of(combined))
                carryover = [combined[-NUM_NEIGHBOURS:]]
            if rows_seen > NUM_NEIGHBOURS:
                yield pad_to_schema(carryover[0][NUM_NEIGHBOURS - rows_seen :])

        return materialize(
            rows.sortWithinPartitions("key", "node").mapInArrow(
                scan_partition, TRAVERSAL_SCHEMA
            )
        )

    def _links_of(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, sketches = (
            bytes_of(batch[name]).reshape(len(batch), -1) for name in ("key", "sketch")
        )
        left, right, depths = prefix_neighbours(keys, 1 + self.min_depth)
        diff_bits = sketches[left] ^ sketches[right]
        differences = np.bitwise_count((diff_bits | diff_bits >> 1) & 0b01010101).sum(
            axis=1
        )
        edges = np.stack([left, right])[:, differences <= self.max_differences]
        edges = np.hstack([edges, chain_oversized_buckets(keys, 1 + self.min_depth)])

        ids = batch["node"].to_numpy()
        linked_rows = np.unique(edges)
        nodes, first_indices, node_indices = np.unique(
            ids[linked_rows], return_index=True, return_inverse=True
        )
        roots = min_connected_nodes(len(nodes), *np.searchsorted(nodes, ids[edges]))
        return pa.record_batch(
            {
                "node": nodes,
                "size": batch["size"].to_numpy()[linked_rows[first_indices]],
                "other": nodes[roots],
                "depth": np.bincount(node_indices, depths[linked_rows]).astype(
                    np.int64
                ),
            }
        )


def prefix_neighbours(keys: np.ndarray, min_depth: int) -> tuple[np.ndarray, ...]:
    """Return the left and right indices of neighbour pairs in sorted byte keys, and each row's depth.

    A row's depth is the length of the longest prefix it shares with `NUM_NEIGHBOURS` other rows,
    but at least `min_depth`. It is paired with nearby rows that share a prefix of that length.
    """
    adjacent_lengths = np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(
        axis=1
    )
    lookahead = sliding_window_view(
        np.pad(adjacent_lengths, (0, NUM_NEIGHBOURS)), NUM_NEIGHBOURS
    )
    prefix_lengths = np.minimum.accumulate(lookahead, axis=1)
    window_depths = sliding_window_view(
        np.pad(prefix_lengths[:, -1], (NUM_NEIGHBOURS, 0)), NUM_NEIGHBOURS + 1
    )
    depths = np.maximum(window_depths.max(axis=1), min_depth)

    left, gaps = np.nonzero(prefix_lengths >= min_depth)
    right = left + gaps + 1
    shares_prefix = prefix_lengths[left, gaps] >= np.minimum(
        depths[left], depths[right]
    )
    return left[shares_prefix], right[shares_prefix], depths


def chain_oversized_buckets(keys: np.ndarray, min_depth: int) -> np.ndarray:
    """Return index pairs linking consecutive rows of each oversized bucket in sorted byte keys.

    Each window of `NUM_NEIGHBOURS + 1` rows is evaluated independently, so batches that overlap by
    `NUM_NEIGHBOURS` rows together produce the same chains as the full input.
    """
    prefixes = keys[:, :min_depth]
    starts = np.flatnonzero(
        (prefixes[NUM_NEIGHBOURS:] == prefixes[:-NUM_NEIGHBOURS]).all(axis=1)
    )
    left = distinct((starts[:, None] + np.arange(NUM_NEIGHBOURS)).ravel())
    return np.stack([left, left + 1])
