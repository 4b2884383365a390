"""Connected components of a graph represented as an edge list.

Each task runs union-find on its local edges and assigns a root to each node. If tasks assign
different roots to the same node, those roots are in the same component. These conflicts form a
smaller graph, and the process repeats until none remain. A task resolves local paths of any length
in one pass, so few passes are needed, and no task needs all the edges of a node or component.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators.relational import join_summary
from plumeline.scratch import materialize, materialize_and_count
from plumeline.settings import MAX_MERGE_EDGES


def node_id(key_columns: Sequence[str]) -> Column:
    """Hash a key into a node ID. Hashing randomises node order, which keeps the pass count low."""
    return F.unhex(F.sha2(F.to_json(F.struct(*key_columns)), 224))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes`: the smallest node ID reachable from `node`.

    `edges` has the columns `node` and `other`, and is treated as undirected.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    for roots in _merge_passes(edges):
        root_lookup = roots.select(
            F.col("node").alias("component"), F.col("root").alias("_root")
        )
        labelled = join_summary(labelled, root_lookup, ["component"], "left").select(
            *nodes.columns, F.coalesce("_root", "component").alias("component")
        )
    return labelled


def with_components_from_materialized_edges(
    nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Run `with_components` on materialized edges, coalesced to reduce the work in later passes."""
    num_partitions = math.ceil(
        (edges.count() + 1) / MAX_MERGE_EDGES.get(edges.sparkSession)
    )
    return with_components(nodes, edges.coalesce(num_partitions))


def _merge_passes(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield each pass's mapping from `node` to the `root` that represents it in the next pass."""
    capacity = MAX_MERGE_EDGES.get(edges.sparkSession)
    schema = edges.select("node", F.col("other").alias("root")).schema
    while True:
        merge = partial(_merge_partition, capacity)
        local_roots = materialize(
            edges.select("node", "other").mapInArrow(merge, schema)
        )
        roots = local_roots.groupBy("node").agg(F.min("root").alias("root"))
        yield roots

        edges, num_edges = materialize_and_count(
            local_roots.join(roots.withColumnRenamed("root", "other"), "node")
            .filter(F.col("root") != F.col("other"))
            .select(F.col("root").alias("node"), "other")
            .distinct()
        )
        if not num_edges:
            return
        # Range partitioning co-locates each root's edges but splits high-degree roots to avoid skew.
        edges = edges.repartitionByRange(
            math.ceil(num_edges / capacity), "other", "node"
        )


def _merge_partition(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= capacity:
            yield _assign_roots(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _assign_roots(pa.Table.from_batches(buffer))


def _assign_roots(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["other"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("node", "other")
    )
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(min_connected_nodes(len(nodes), src, dst))}
    )


def min_connected_nodes(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in `range(count)` to the smallest node reachable via edges `src[i]`-`dst[i]`."""
    parent = np.arange(count)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
