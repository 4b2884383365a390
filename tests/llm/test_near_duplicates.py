"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from plumeline.llm import exact_links, queries
from plumeline.llm.exact_links import BLOCK_DOCUMENTS
from plumeline.llm.lsh_forest import (
    NUM_HASHES,
    NUM_NEIGHBOURS,
    Forest,
    prefix_neighbours,
    compute_signatures,
)
from plumeline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from plumeline.operators.components import with_components
from plumeline.operators.relational import create_local_df
from plumeline.sqltext import load_sql
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_words,
    random_words,
    text,
    with_conflicting_columns,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts, width, similarity):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (
            re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(ASCII_LOWERCASE_MAP))
            for t in texts
        )
    ]
    group_ids = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(similarity)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(shingle_sets))
    ]


def assert_matches_brute_force(spark, texts, width=3, similarity=0.85):
    expected = brute_force_near_duplicates(texts, width, similarity)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), width, similarity
    )
    assert_same_rows(groups_df.drop("n_rows"), expected)
    return [row[2] for row in expected]


def test_groups_in_provided_documents_match_reference_sql(spark, given_dir):
    expected = run_sql(given_dir, load_sql("llm/duplicate_groups"))
    assert_same_table(queries.duplicate_groups(spark, given_dir), expected)


def test_handles_threshold_boundary_transitive_links_and_edge_cases(spark):
    words = random_words(1, 102)
    chain = random_words(2, 400)
    long_doc = random_words(3, 200_000)
    texts = [text(words), text(words[:87]), text(words[16:])]
    texts += [text(chain[start : start + 200]) for start in range(190, -1, -10)]
    texts += [
        *EDGE_CASE_TEXTS,
        "",
        "SAME\tRow",
        "É",
        "é",
        text(long_doc),
        text(long_doc[:-9], "end"),
    ]
    group_ids = assert_matches_brute_force(spark, texts)
    assert group_ids[:3] == [0, 0, 2] and set(group_ids[3:23]) == {3}


def test_dense_cluster_near_threshold_keeps_links_across_blocks_and_partitions(
    spark, as_if_huge, configure
):
    configure({BLOCK_DOCUMENTS.key: 3, "spark.plumeline.maxMergeEdges": 2000})
    rng = random.Random(4)
    words = random_words(4, 150)
    variants = [
        replace_words(words, rng.sample(range(150), 2 + i % 5), f"v{i}-")
        for i in range(240)
    ]
    edited_variants = [
        replace_words(variant, [70], f"o{i}-")
        for i, variant in enumerate(variants[::7])
    ]
    texts = list(map(text, [*variants, words, *edited_variants, *[variants[0]] * 50]))
    group_ids = assert_matches_brute_force(spark, texts, width=5, similarity=0.8)
    assert 20 < len(set(group_ids)) < 200


def test_templated_pages_avoid_all_pairs_comparison(spark, configure, monkeypatch):
    configure({BLOCK_DOCUMENTS.key: 2})
    row_counts = []
    original_link_cells = exact_links._link_cells

    def spy_link_cells(cells, rule):
        row_counts.append(cells.count())
        return original_link_cells(cells, rule)

    monkeypatch.setattr(exact_links, "_link_cells", spy_link_cells)
    pages = [
        text(random_words(7, 200), random_words(100 + i, 20 + i % 9))
        for i in range(400)
    ]
    group_ids = assert_matches_brute_force(
        spark, [*pages, text(pages[5], "more"), text(pages[9], "more")]
    )
    assert group_ids[-2:] == [5, 9] and sum(row_counts) < 2 * len(pages)


@pytest.mark.parametrize(
    ("width", "similarity", "edits"), [(3, 0.85, 25), (5, 0.8, 21)]
)
def test_two_versions_stay_linked_when_each_has_many_near_duplicates(
    spark, width, similarity, edits
):
    texts = []
    for seed in range(30):
        words = random_words(1000 + seed, 1000)
        for version in (
            words,
            replace_words(words, range(20, 20 + 30 * edits, 30), "e"),
        ):
            texts += [text(version, f"copy{len(texts) + i}") for i in range(12)]
    assert len(set(assert_matches_brute_force(spark, texts, width, similarity))) == 30


@pytest.mark.parametrize(
    ("between", "partitions"), [(NUM_NEIGHBOURS, 1), (60, 1), (60, 23)]
)
def test_finds_pair_regardless_of_distance_in_sort_order(
    spark, configure, between, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    # Synthetic signatures: all share one bucket, and only the first and last have similar sketches.
    forest = Forest.for_similarity(0.85, 1e-5)
    rng = random.Random(8)
    last_node = between + 1
    rows = []
    for node in range(last_node + 1):
        signature = bytes(forest.min_depth) + bytes([node]) + rng.randbytes(NUM_HASHES)
        sketch = random.Random(node % last_node).randbytes(NUM_HASHES // 4)
        rows.append((node, 200, signature[:NUM_HASHES], sketch))
    signatures_df = create_local_df(
        spark, rows, "node long, size long, signature binary, sketch binary"
    )
    components = collect_by_id(
        with_components(signatures_df, forest.candidate_links(signatures_df)),
        "component",
        "node",
    )
    assert components[last_node] == components[0]


def test_templated_pages_with_near_duplicates_are_split_by_rare_shingles(
    spark, configure, monkeypatch
):
    configure({BLOCK_DOCUMENTS.key: 2})
    row_counts = []
    original_link_cells = exact_links._link_cells

    def spy_link_cells(cells, rule):
        row_counts.append(cells.count())
        return original_link_cells(cells, rule)

    monkeypatch.setattr(exact_links, "_link_cells", spy_link_cells)
    pages = [[*random_words(7, 152), *random_words(100 + i, 50)] for i in range(200)]
    truncated_pages = [page[: 172 - i % 2] for i, page in enumerate(pages)]
    group_ids = assert_matches_brute_force(
        spark, list(map(text, [*pages, *truncated_pages]))
    )
    assert group_ids[200::2] == list(range(0, 200, 2)) and len(set(group_ids)) == 300
    assert sum(row_counts) < 3 * len(group_ids)


def test_finds_pairs_across_single_row_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    words = random_words(5, 1000)
    assert assert_matches_brute_force(
        spark, [text(words), text(words[1:])], similarity=0.99
    ) == [0, 0]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    words = random_words(6, 100)
    rows = [
        (5, text(words)),
        (3, text(words[1:])),
        (3, text(words[1:])),
        (8, None),
        (9, None),
    ]
    rows += [(None, text(words)), (None, text(words)), (7, "b"), (7, "a"), (10, "B")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_local_df(spark, rows, DOCS_SCHEMA))
    )
    expected = [rows[i] for i in (1, 3, 4, 5, 6, 8)]
    assert_same_table(
        deduplicated_df,
        with_conflicting_columns(create_local_df(spark, expected, DOCS_SCHEMA)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signature_match_rate_estimates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**64, (200, 100), np.uint64)
    overlapping_sets = hashes[:, :90], hashes[:, 10:]
    left, right = (
        b"".join(compute_signatures(list(sets))["signature"])
        for sets in overlapping_sets
    )
    assert np.mean([a == b for a, b in zip(left, right)]) == pytest.approx(
        0.8, abs=0.01
    )


def test_prefix_depth_increases_only_in_dense_regions():
    dense_keys = [[1, 1, 1, suffix] for suffix in range(NUM_NEIGHBOURS + 1)]
    keys = np.array(
        [
            [0, 0, 0, 0],
            [0, 9, 9, 9],
            *dense_keys,
            *([1, 2, 2, row[3]] for row in dense_keys),
        ]
    )
    left, right, depths = prefix_neighbours(keys, min_depth=1)
    assert depths.tolist() == [1, 1] + [3] * 2 * len(dense_keys)
    prefix_differs = keys[left, 1] != keys[right, 1]
    assert list(zip(left[prefix_differs], right[prefix_differs])) == [(0, 1)]


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 1.0])
def test_lsh_forest_meets_target_false_negative_rate(similarity):
    forest = Forest.for_similarity(similarity, 1e-5)
    assert (1 - similarity**forest.min_depth) ** forest.trees <= 1e-5
