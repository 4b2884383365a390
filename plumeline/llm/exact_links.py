"""Verify near-duplicate candidates by exact Jaccard similarity on their full shingle sets.

Each candidate group (`family`) is hash-partitioned into blocks, and its most central document, the
anchor, is replicated to every block. This resolves small groups entirely and, in large groups,
every document connected to the anchor within its block. Only the unmatched documents (`stray`) are
then compared with the whole group, tile by tile. This preserves connectivity within a group, bounds
the number of shingles a task holds, and emits a spanning forest rather than all pairs.

Pages generated from one template are all unmatched, so their tile count would grow quadratically.
In groups with many unmatched documents, those with too many unique shingles to match anything are
therefore pruned. The rest are split into subgroups by their rarest shingles, which never separates
a matching pair, and each subgroup is verified with its own anchor.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.llm.batches import (
    Columns,
    arrow_schema,
    to_record_batches,
    map_texts,
    text_slices,
)
from plumeline.llm.words import Words, mix64
from plumeline.operators.components import (
    min_connected_nodes,
    with_components_from_materialized_edges,
)
from plumeline.operators.relational import broadcast_if_small, join_summary
from plumeline.scratch import materialize
from plumeline.settings import ConfigurableLimit

# Approximate number of documents per block. Each side of a tile has `TILE_BLOCKS` times as many.
BLOCK_DOCUMENTS = ConfigurableLimit("spark.plumeline.llm.blockDocuments", 64)
TILE_BLOCKS = 16
# When sizing blocks, a long document counts as one document per this many shingles.
SHINGLES_PER_DOCUMENT = 2048
# The document-shingle incidence matrix is multiplied in chunks of this many entries.
MAX_MATRIX_CELLS = 1 << 22

CELL_KEY = ("family", "block", "stripe")
EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if their sets of `width`-word shingles have at least this Jaccard `similarity`."""

    width: int
    similarity: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return Words.of(pc.ascii_lower(texts)).shingle_sets(self.width)

    def linked(
        self, shingle_sets: Sequence[np.ndarray], probes: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix whose entry (i, j) is true if set `probes[i]` matches set `j`."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        overlaps = _intersection_sizes(shingle_sets, sizes, probes)
        union_sizes = sizes[probes, None] + sizes - overlaps
        return (overlaps > 0) & (
            overlaps * self.similarity.denominator
            >= union_sizes * self.similarity.numerator
        )


def find_verified_edges(
    docs: DataFrame, members: DataFrame, rule: SimilarityRule, split: bool = True
) -> DataFrame:
    """Return (`node`, `other`) edges with the same connectivity as all matches within each group.

    `members` has one row per document: `node` (its `doc_id`), `family`, `size` and `centrality`.
    With `split`, groups with many unmatched documents are split once. This reduces work without
    changing the connected components.
    """
    block_size = BLOCK_DOCUMENTS.get(docs.sparkSession)
    groups = members.groupBy("family").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("anchor"),
        _bucket_count(block_size).alias("blocks"),
        _bucket_count(block_size * TILE_BLOCKS).alias("tiles"),
    )
    members = materialize(join_summary(members, groups, ["family"]))
    is_anchor = F.col("node") == F.col("anchor")
    blocks = _join_texts(docs, members).select(
        "family",
        F.explode(_target_buckets("blocks", everywhere=is_anchor)).alias("block"),
        F.lit(0).alias("stripe"),
        is_anchor.alias("leads"),
        F.lit(True).alias("probe"),
        F.col("node").alias("label"),
        "text",
    )
    edges = _link_cells(blocks, rule)

    multi_block = members.filter(F.col("blocks") > 1).join(edges, "node", "left")
    multi_block = multi_block.withColumn("label", F.coalesce("other", "node"))
    multi_block = multi_block.withColumn("stray", F.col("label") != F.col("anchor"))
    is_unmatched = F.col("stray")
    stripe_counts = _count_stripes(multi_block, block_size)
    max_stripes = stripe_counts.agg(F.max("stripes")).first()[0]
    if not max_stripes:
        return edges
    if split and max_stripes > 1:
        oversized = materialize(
            multi_block.join(
                stripe_counts.filter(F.col("stripes") > 1), "family", "semi"
            )
        )
        subgroups = _split_candidate_groups(docs, oversized, rule)
        edges = edges.union(find_verified_edges(docs, subgroups, rule, split=False))
        stripe_counts = stripe_counts.filter(F.col("stripes") == 1)

    probe_flags = F.when(is_unmatched, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    tiles = (
        _join_texts(docs, materialize(multi_block.join(stripe_counts, "family")))
        .withColumn("probe", F.explode(probe_flags))
        .withColumn(
            "block", F.explode(_target_buckets("tiles", everywhere=F.col("probe")))
        )
        .withColumn(
            "stripe", F.explode(_target_buckets("stripes", everywhere=~F.col("probe")))
        )
        .select(*CELL_KEY, (~is_unmatched).alias("leads"), "probe", "label", "text")
    )
    return edges.union(_link_cells(tiles, rule))


def _count_stripes(members: DataFrame, block_size: int) -> DataFrame:
    """Count the stripes (tile-sized buckets) needed for each group's unmatched documents, if any."""
    unmatched = members.filter("stray").groupBy("family")
    return materialize(
        unmatched.agg(_bucket_count(block_size * TILE_BLOCKS).alias("stripes"))
    )


def _split_candidate_groups(
    docs: DataFrame, members: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Prune isolated members and split the rest into subgroups with no matches between them."""
    isolated_nodes = _find_isolated_nodes(_join_texts(docs, members), rule)
    members = materialize(members.join(isolated_nodes, "node", "anti"))
    edges = _prefix_filter_edges(_join_texts(docs, members), rule)
    components = with_components_from_materialized_edges(
        members.select("node", "size", "centrality"), edges
    )
    return materialize(components.withColumnRenamed("component", "family"))


def _prefix_filter_edges(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return materialized edges that connect every matching pair in a group, by prefix filtering.

    With shingles ordered from rarest to most frequent, the intersection of two texts lies in the
    suffix of each that starts at their rarest shared shingle (`rest` is its length). Both suffixes
    must be long enough to match some text, and the smaller text's long enough to match one of its
    own size. All texts that qualify at a shingle are linked to one hub to avoid enumerating pairs.
    """
    keyed_texts = texts.select(
        "family", "node", F.xxhash64("node", "text").alias("owner"), "text"
    )
    schema = "shingle long, node long, owner long, size long"
    postings = map_texts(keyed_texts, partial(_explode_shingles, rule), schema)
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node", "owner").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = join_summary(postings, shared_shingles, ["shingle"]).withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    suffix_length, size = F.col("rest"), F.col("size")
    numerator, denominator = rule.similarity.as_integer_ratio()
    probe_prefixes = materialize(
        ranked.filter(suffix_length * denominator >= size * numerator).drop("owner")
    )
    index_prefixes = probe_prefixes.filter(
        suffix_length * denominator >= (2 * size - suffix_length) * numerator
    )
    hubs = index_prefixes.groupBy("shingle").agg(F.min("node").alias("other"))
    return materialize(
        join_summary(probe_prefixes, hubs, ["shingle"])
        .select("node", "other")
        .distinct()
    )


def _explode_shingles(rule: SimilarityRule, texts: pa.RecordBatch) -> Columns:
    """Return one row per text and shingle, with hashes salted by group to keep groups separate."""
    shingle_sets = rule.sets(texts["text"])
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    salted = (
        np.concatenate(shingle_sets)
        + mix64(texts["family"].to_numpy().view(np.uint64))[rows]
    )
    metadata = {name: texts[name].take(rows) for name in ("node", "owner")}
    return metadata | {"shingle": salted.view(np.int64), "size": sizes[rows]}


def _find_isolated_nodes(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the nodes that provably have no match within their group.

    A shingle is `private` if no other text in the group has it. Private shingles count towards the
    union of two texts but never their intersection, which gives an upper bound on the similarity.
    """
    keyed_texts = texts.select(
        "family", "node", F.xxhash64("node", "text").alias("owner"), "text"
    )
    metadata_cols = ("family", "node", "owner", "size")
    schema = ", ".join(
        f"{name} long" for name in ("shingle", "holders", *metadata_cols)
    )
    private_counts = materialize(
        map_texts(keyed_texts, partial(_shingle_document_frequencies, rule), schema)
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.max(name).alias(name) for name in metadata_cols),
        )
        .filter(F.col("holders") == 1)
        .groupBy(*metadata_cols)
        .agg((F.count("*") - 1).alias("private"))
    )
    size = F.col("size")
    num_private = F.col("private")
    group_minimums = private_counts.groupBy("family").agg(
        F.min(size).alias("least_size"), F.min(num_private).alias("least_private")
    )
    min_union = F.greatest(
        size + F.col("least_private"), num_private + F.col("least_size")
    )
    below_threshold = (
        size - num_private
    ) * rule.similarity.denominator < min_union * rule.similarity.numerator
    nodes = join_summary(private_counts, group_minimums, ["family"]).groupBy("node")
    return materialize(
        nodes.agg(F.bool_and(below_threshold).alias("far")).filter("far").select("node")
    )


def _shingle_document_frequencies(
    rule: SimilarityRule, texts: pa.RecordBatch
) -> Columns:
    """Return each shingle's document frequency per group, and the ids of one text containing it.

    Each text's `owner` hash is added as a sentinel shingle, so that every text has a private one.
    """
    shingle_sets = rule.sets(texts["text"])
    sizes, rows = np.array(
        [len(shingle_set) for shingle_set in shingle_sets]
    ), np.arange(len(shingle_sets))
    rows = np.concatenate([np.repeat(rows, sizes), rows])
    text_ids, group_ids = (
        texts[name].to_numpy().view(np.uint64) for name in ("owner", "family")
    )
    salted = np.concatenate([*shingle_sets, text_ids]) + mix64(group_ids)[rows]
    shingles, first_indices, frequencies = np.unique(
        salted, return_index=True, return_counts=True
    )
    metadata = {
        name: texts[name].take(rows[first_indices])
        for name in ("family", "node", "owner")
    }
    counts = {
        "shingle": shingles.view(np.int64),
        "holders": frequencies,
        "size": sizes[rows[first_indices]],
    }
    return metadata | counts


def _bucket_count(documents: int) -> Column:
    """Build an aggregate for the number of buckets a group needs, at about `documents` per bucket."""
    total_weight = F.sum(F.greatest("size", F.lit(SHINGLES_PER_DOCUMENT)))
    return F.least(
        F.ceil(total_weight / (SHINGLES_PER_DOCUMENT * documents)), F.count("*")
    ).cast("int")


def _target_buckets(num_buckets_col: str, everywhere: Column) -> Column:
    """Return a row's bucket ids: all of them if `everywhere`, otherwise the one its id hashes to."""
    hash_bucket = F.array(F.pmod(F.xxhash64("node"), num_buckets_col).cast("int"))
    return F.when(
        everywhere, F.sequence(F.lit(0), F.col(num_buckets_col) - 1)
    ).otherwise(hash_bucket)


def _join_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return texts.join(broadcast_if_small(members, members.count()), "node").distinct()


def _link_cells(cells: DataFrame, rule: SimilarityRule) -> DataFrame:
    """In each cell, link every label to the first one connected to it through the probes' matches."""
    sorted_cells = cells.repartition(*CELL_KEY).sortWithinPartitions(
        *CELL_KEY, F.desc("leads"), "label"
    )
    schema = arrow_schema(EDGE_SCHEMA)
    edges = sorted_cells.mapInArrow(
        lambda batches: to_record_batches(_compute_edges(rule, batches), schema),
        EDGE_SCHEMA,
    )
    return materialize(edges)


def _compute_edges(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    def iter_rows() -> Iterator[tuple]:
        for batch in text_slices(batches):
            columns = (
                batch[name].to_pylist() for name in (*CELL_KEY, "label", "probe")
            )
            yield from zip(*columns, rule.sets(batch["text"]))

    for _, cell in groupby(iter_rows(), itemgetter(0, 1, 2)):
        *_, labels, is_probe, shingle_sets = zip(*cell)
        label_to_index = {
            label: index for index, label in enumerate(dict.fromkeys(labels))
        }
        nodes, node_indices = list(label_to_index), np.array(
            [label_to_index[label] for label in labels]
        )
        probes = np.flatnonzero(is_probe)
        left, right = np.nonzero(rule.linked(shingle_sets, probes))
        roots = min_connected_nodes(
            len(nodes), node_indices[probes[left]], node_indices[right]
        )
        yield from (
            (node, nodes[root])
            for node, root in zip(nodes, roots)
            if node != nodes[root]
        )


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each probe set with every other set."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[order]
    is_repeat = np.zeros(len(shingles) + 1, bool)
    is_repeat[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(probes), len(shingle_sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_width = max(MAX_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[probes] @ incidence.T).astype(np.int64)
    return overlaps
