"""Approximate nearest neighbour search with cross-polytope LSH (Andoni et al., 2015).

Each vector is projected onto the unit sphere and pseudo-randomly rotated by three rounds of sign
flips and fast Hadamard transforms. Its hash is the nearest signed axis, and two hashes form its
bucket key in each table. A query probes its own bucket and those of its next-nearest axes in every
table (multi-probe), and the candidates are reranked by exact distance.

Vectors are hash-partitioned by id into shards, and queries into blocks. Each task indexes one
shard and searches it for one block, so task memory is bounded, skewed buckets are spread across
all shards, and candidate pairs are never shuffled.

Vectors and queries have the columns `vec_id` and `embedding`. A row is dropped if its id is null,
if its vector is null, zero or has a null or non-finite component, or if its dimension isn't the
most common one among the vectors. Rows are deduplicated by id, keeping the vector that sorts first.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from plumeline.llm.ragged import lengths_to_offsets, concat_ranges
from plumeline.llm.words import distinct
from plumeline.operators.relational import deduplicate_by_key, top_n_per_group
from plumeline.settings import ConfigurableLimit

# Approximate upper bound on the number of components in a vector shard or query block.
MAX_SHARD_COMPONENTS = ConfigurableLimit(
    "spark.plumeline.llm.maxShardComponents", 8_000_000
)

# Maximum number of coordinates per hash, which caps each table at 65,536 buckets.
MAX_AXES = 128
ROTATION_ROWS = 64

CandidateFinder = Callable[[np.ndarray, np.ndarray, int], Iterator[np.ndarray]]


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Hash functions for all LSH tables, plus the multi-probe depth (`reach`).

    A query probes the bucket of its a-th and b-th nearest axes if `a * b <= reach`.
    """

    centre: np.ndarray
    radius: float
    signs: np.ndarray
    reach: int = 1

    @classmethod
    def around(
        cls, sample: np.ndarray, tables: int, seed: int
    ) -> "CrossPolytopeTables":
        centre = sample.mean(axis=0)
        radius = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
        padded_dim = 1 << len(centre).bit_length()
        signs = np.random.default_rng(seed).choice(
            [-1, 1], (3, padded_dim, tables, 2, 1)
        )
        return cls(centre, radius, signs.astype(np.float32))

    @property
    def axes(self) -> int:
        return 2 * min(self.signs.shape[1], MAX_AXES)

    def nearest_axes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hashes of the vectors, indexed by row, table and hash function."""
        return np.concatenate(
            [coords.argmax(axis=-1) for coords in self._nearness(vectors)]
        )

    def axes_by_nearness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's axes per table and hash function, sorted nearest first."""
        for coords in self._nearness(vectors):
            yield from np.argsort(-coords, axis=-1, kind="stable")

    def reach_needed(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the minimum `reach` at which each query finds its target in at least one table."""
        pairs = zip(self.axes_by_nearness(queries), self.nearest_axes(targets))
        ranks = np.array(
            [(order == axes[..., None]).argmax(axis=-1) + 1 for order, axes in pairs]
        )
        return ranks.prod(axis=-1).min(axis=-1)

    def candidates(
        self, rows: np.ndarray, queries: np.ndarray, least: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate row indices per query, probing more buckets until `least` are found."""
        table_ids = np.arange(self.signs.shape[2])
        hashes = self.nearest_axes(rows)
        buckets = self._bucket(table_ids, hashes[..., 0], hashes[..., 1]).ravel()
        bucket_rows = (np.argsort(buckets) // len(table_ids)).astype(np.int32)
        sizes = np.bincount(buckets, minlength=len(table_ids) * self.axes**2)
        offsets = lengths_to_offsets(sizes)

        ranks = np.arange(1, self.axes + 1)
        probe_costs = np.outer(ranks, ranks).ravel()
        first_ranks, second_ranks = np.divmod(
            np.argsort(probe_costs, kind="stable"), self.axes
        )
        initial_probes = int((probe_costs <= self.reach).sum())
        for order in self.axes_by_nearness(queries):
            num_probes = initial_probes
            row_indices = bucket_rows[:0]
            while len(row_indices) < min(least, len(rows)):
                axes = (
                    order[:, 0, first_ranks[:num_probes]],
                    order[:, 1, second_ranks[:num_probes]],
                )
                probed = self._bucket(table_ids[:, None], *axes).ravel()
                row_indices = distinct(
                    bucket_rows[concat_ranges(offsets[probed], sizes[probed])]
                )
                num_probes *= 4
            yield row_indices

    def _bucket(
        self, table: np.ndarray, hash_a: np.ndarray, hash_b: np.ndarray
    ) -> np.ndarray:
        return (table * self.axes + hash_a) * self.axes + hash_b

    def _nearness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of coordinates along all signed axes, indexed by row, table and hash."""
        for start in range(0, len(vectors), ROTATION_ROWS):
            rotated = self._on_sphere(vectors[start : start + ROTATION_ROWS])[
                :, None, None
            ]
            for signs in self.signs:
                rotated = hadamard_transform(rotated * signs)
            truncated = rotated[:MAX_AXES].swapaxes(0, -1)
            yield np.concatenate([truncated, -truncated], axis=-1)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map the vectors to unit-length columns by inverse stereographic projection.

        Unlike L2 normalisation, this separates vectors that differ only in magnitude.
        """
        scaled = ((vectors - self.centre) / self.radius).T
        factor = 2 / (1 + np.square(scaled).sum(axis=0))
        projected = np.zeros((self.signs.shape[1], len(vectors)), np.float32)
        projected[: len(scaled)] = scaled * factor
        projected[len(scaled)] = 1 - factor
        return projected


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform on axis 0, whose length must be a power of 2."""
    source = values.copy()
    target = np.empty(values.shape, values.dtype)
    for step in range(len(values).bit_length() - 1):
        halves = source.reshape(1 << step, 2, -1)
        output = target.reshape(1 << step, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=output[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=output[:, 1])
        source, target = target, source
    return source


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    target_recall: float = 0.98,
    tables: int = 16,
    sample_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the Euclidean distance in double
    precision. Ties are broken by ascending id. With fewer rows than `count`, all are returned.

    Every row is indexed. Only the sphere and the probe depth are fitted on a sample: the depth is
    tuned so that `sample_size` rows achieve `target_recall` against their exact neighbours.
    """
    grid = _Grid.of(vectors)
    sample = (
        grid.rows.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(sample_size)
        .toArrow()
    )
    if not sample.num_rows:
        return grid.search(queries, count, _brute_force_candidates)
    index = CrossPolytopeTables.around(_to_matrix(sample["embedding"]), tables, seed)

    sample_df = vectors.sparkSession.createDataFrame(sample)
    query_df = sample_df.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("origin")
    )
    exact_df = grid.search(sample_df, count, _brute_force_candidates).join(
        F.broadcast(query_df), "query_id"
    )
    pairs = deduplicate_by_key(
        grid.rows.join(F.broadcast(exact_df), "vec_id"), ["query_id", "vec_id"]
    )
    pairs = pairs.toArrow()
    if pairs.num_rows:
        min_reach = index.reach_needed(
            _to_matrix(pairs["origin"]), _to_matrix(pairs["embedding"])
        )
        index = replace(
            index, reach=int(np.quantile(min_reach, target_recall, method="higher"))
        )
    return grid.search(queries, count, index.candidates)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Find exact neighbours by blockwise brute force, with the schema of `nearest_neighbours`."""
    return _Grid.of(vectors).search(queries, count, _brute_force_candidates)


def measure_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in `approx_df`, or 1 if `exact_df` is empty."""
    hits_df = approx_df.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(
        F.coalesce(F.avg(F.isnotnull("hit").cast("int")), F.lit(1.0))
    ).first()[0]


@dataclass(frozen=True)
class _Grid:
    """The valid vectors of a table, searched with one partition per (shard, query block) pair."""

    rows: DataFrame
    row_count: int
    length: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Grid":
        valid_df = _filter_valid_vectors(vectors)
        length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
        length, row_count = length_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        return cls(valid_df.filter(F.size("embedding") == length), row_count, length)

    def search(
        self, queries: DataFrame, count: int, finder: CandidateFinder
    ) -> DataFrame:
        spark = self.rows.sparkSession
        queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.length
        )
        # The hash tables use about as much memory per row as 64 vector components.
        rows_per_task = max(1, MAX_SHARD_COMPONENTS.get(spark) // max(self.length, 64))
        num_shards = max(
            math.ceil(self.row_count / rows_per_task),
            spark.sparkContext.defaultParallelism,
        )
        num_blocks = max(math.ceil(queries.count() / rows_per_task), 1)

        def hash_partition(num_partitions: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")

        def replicate(num_partitions: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

        def group_by_cell(rows: DataFrame, shard: Column, block: Column) -> GroupedData:
            keyed_df = deduplicate_by_key(rows, ["vec_id"]).withColumns(
                {"shard": shard, "block": block}
            )
            keyed_df = keyed_df.withColumn(
                "cell", F.col("shard") * num_blocks + F.col("block")
            )
            return keyed_df.repartitionById(num_shards * num_blocks, "cell").groupBy(
                "cell"
            )

        def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _rerank(shard, block, count, finder)

        cogrouped = group_by_cell(
            self.rows, hash_partition(num_shards), replicate(num_blocks)
        ).cogroup(
            group_by_cell(queries, replicate(num_shards), hash_partition(num_blocks))
        )
        matches_df = cogrouped.applyInArrow(
            search_cell, "query_id long, vec_id long, score double"
        )
        ranked_df = top_n_per_group(
            matches_df, ["query_id"], [F.col("score"), F.col("vec_id")], count
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _rerank(
    shard: pa.Table, block: pa.Table, count: int, finder: CandidateFinder
) -> pa.Table:
    """Return the `count` nearest candidates in the shard for each query in the block."""
    results = {"query_id": [], "vec_id": [], "score": []}
    if shard.num_rows and block.num_rows:
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"])
        query_ids = block["vec_id"].to_pylist()
        queries = _to_matrix(block["embedding"])
        for query_id, query, candidates in zip(
            query_ids, queries, finder(vectors, queries, count + 1)
        ):
            candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            if len(distances) > count:
                within_cutoff = (
                    distances <= np.partition(distances, count - 1)[count - 1]
                )
                candidates = candidates[within_cutoff]
                distances = distances[within_cutoff]
            top_k = np.lexsort([ids[candidates], distances])[:count]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[candidates[top_k]].tolist()
            results["score"] += distances[top_k].tolist()
    return pa.table(
        results, pa.schema(zip(results, [pa.int64(), pa.int64(), pa.float64()]))
    )


def _brute_force_candidates(
    rows: np.ndarray, queries: np.ndarray, least: int
) -> Iterator[np.ndarray]:
    return (np.arange(len(rows)) for _ in queries)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)
