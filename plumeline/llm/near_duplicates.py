"""Group exact and near-duplicate documents.

1. Compute a fingerprint and a MinHash signature of each text's shingle set in a single pass.
2. Filter out texts that share no signature prefix, and keep one representative of identical sets.
3. Find candidates among the representatives with `lsh_forest`. Connected ones form a `family`.
4. Verify the candidates in each `family` on their full shingle sets with `exact_links`.
5. Group documents by the connected components of the exact-duplicate and verified edges.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A shingle set holds the
64-bit hashes of a text's shingles. A text with too few words is a single shingle. Null texts and
texts without words have an empty set and match nothing; rows with a null id never match either.
Rows with the same id are treated as one document, which has the edges of all its texts.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_texts
from plumeline.llm.exact_links import SimilarityRule, find_verified_edges
from plumeline.llm.lsh_forest import Forest, compute_signatures
from plumeline.operators.components import with_components_from_materialized_edges
from plumeline.operators.relational import (
    broadcast_if_small,
    join_summary,
    deduplicate_by_key,
)
from plumeline.scratch import materialize

SIGNATURE_SCHEMA = (
    "node long, size long, fingerprint binary, signature binary, sketch binary"
)


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, miss_rate: float = 1e-5
) -> DataFrame:
    """Return one row per `doc_id`, with `n_rows`, `n_shingles`, `component_id` and `kept`.

    Documents match if their sets of `width`-word shingles have at least this Jaccard `similarity`.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    There are no false positives. A pair at the threshold is missed only if it shares no bucket or
    its sketches differ too much. `miss_rate` bounds the probability of each case, regardless of
    how many other documents resemble the pair.
    """
    rule = SimilarityRule(width, Fraction(similarity).limit_denominator(1_000_000))
    forest = Forest.for_similarity(similarity, miss_rate)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    signatures = materialize(
        map_texts(texts, partial(_document_signatures, rule), SIGNATURE_SCHEMA)
    )

    colliding_docs = forest.with_company(
        signatures.filter(F.isnotnull("node") & (F.col("size") > 0))
    )
    representatives = colliding_docs.groupBy(
        "fingerprint", "size", "signature", "sketch"
    )
    candidates = forest.candidate_links(
        representatives.agg(F.min("node").alias("node"))
    )
    members = candidates.groupBy("node").agg(
        F.max("size").alias("size"), F.sum("depth").alias("centrality")
    )
    members = with_components_from_materialized_edges(members, candidates)
    members = materialize(members.withColumnRenamed("component", "family"))

    edges = find_verified_edges(docs, members, rule).union(
        _exact_duplicate_edges(colliding_docs)
    )
    doc_stats = signatures.groupBy("node").agg(
        F.count("*").alias("rows"), F.max("size").alias("size")
    )
    return with_components_from_materialized_edges(doc_stats, edges).select(
        F.col("node").alias("doc_id"),
        F.col("rows").alias("n_rows"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("node").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, choosing the smallest id, then text.

    All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, width, similarity)
    needs_dedup = F.isnotnull("doc_id") & (~F.col("kept") | (F.col("n_rows") > 1))
    affected_ids = materialize(groups.filter(needs_dedup).select("doc_id", "kept"))
    num_affected, num_repeated = affected_ids.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(affected_ids, num_affected), "doc_id", "anti"
    )
    if num_repeated:
        repeated_id_rows = rows.join(
            broadcast_if_small(affected_ids.filter("kept"), num_repeated),
            "doc_id",
            "semi",
        )
        deduplicated = deduplicated.union(
            deduplicate_by_key(
                repeated_id_rows, ["doc_id"], [F.col("text"), F.to_json("row")]
            )
        )
    return deduplicated.select("row.*")


def _document_signatures(rule: SimilarityRule, docs: pa.RecordBatch) -> Columns:
    shingle_sets = rule.sets(docs["text"])
    return {
        "node": docs["node"],
        "size": [len(shingle_set) for shingle_set in shingle_sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
        ],
        **compute_signatures(shingle_sets),
    }


def _exact_duplicate_edges(signatures: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest document id with the same shingle set."""
    duplicate_groups = (
        signatures.groupBy("fingerprint")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter(F.col("other") != F.col("last"))
    )
    edges = join_summary(signatures, duplicate_groups, ["fingerprint"]).filter(
        F.col("node") != F.col("other")
    )
    return materialize(edges.select("node", "other"))
