"""Tests for benchmark decontamination against a brute-force comparison of items and documents."""

import random
import re

import pytest

from plumeline.llm import queries
from plumeline.llm.decontamination import (
    MAX_INDEX_SHINGLES,
    drop_contaminated,
    find_leaks,
    sketch_length,
)
from plumeline.operators.relational import create_local_df
from plumeline.sqltext import load_sql
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm.builders import (
    DOCS_SCHEMA,
    make_documents_df,
    replace_words,
    make_edge_case_documents_df,
    random_words,
    text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(passage):
    words = re.findall(r"[^\W_]+", passage.lower())
    return set(zip(*(words[i:] for i in range(5))))


def test_leaks_in_provided_data_match_reference_sql(spark, given_dir):
    expected = run_sql(given_dir, load_sql("llm/benchmark_leaks"))
    assert expected.num_rows
    assert_same_table(queries.benchmark_leaks(spark, given_dir), expected)


@pytest.mark.parametrize("index_shingles", [1_000, 1_000_000])
def test_matches_brute_force_for_full_truncated_edited_and_split_items(
    spark, configure, index_shingles
):
    configure({MAX_INDEX_SHINGLES.key: index_shingles})
    rng = random.Random(0)
    items = [random_words(size, size) for size in (5, 6, 7, 14, 24, 37, 60, 300, 2000)]
    texts = [text(random_words(1, 250_000), items[3])]
    for item in items:
        half = (len(item) - 3) // 2 + 4
        filler = random_words(2, 50)
        texts += [text(filler, item[:half]), text(item[: half - 1], filler)]
        texts += [
            ", ".join(item).upper(),
            text(item[: half - 3], filler, item[half - 3 :]),
        ]
        for edits in range(1, 6):
            positions = rng.sample(range(len(item)), edits * len(item) // 25)
            texts.append(text(filler, replace_words(item, positions, "x"), filler))

    item_shingle_sets = [shingles(text(item)) for item in items]
    expected = [
        (
            doc_id,
            item_id,
            len(doc_shingles & item),
            len(item),
            len(doc_shingles & item) / len(item),
        )
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item in enumerate(item_shingle_sets)
        if 2 * len(doc_shingles & item) >= len(item)
    ]
    benchmark_df = create_local_df(
        spark, list(enumerate(map(text, items))), ITEMS_SCHEMA
    )
    assert_same_rows(
        find_leaks(make_documents_df(spark, texts), benchmark_df), expected
    )


def test_sketch_length_is_bounded_for_long_items():
    assert sketch_length(1, 1, 1e-9) == 1
    assert sketch_length(10, 5, 0) == 7
    assert sketch_length(1_000_000, 500_000, 1e-9) < 40


def test_drops_only_contaminated_rows(spark):
    item = text(random_words(3, 20))
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "same row")]
    contaminated_df = create_local_df(
        spark, [(20, item), (20, item), (None, f"see {item}")], DOCS_SCHEMA
    )
    docs_df = make_edge_case_documents_df(spark).union(contaminated_df)
    benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df), with_conflicting_columns(benchmark_df)
    )
    assert_same_table(
        clean_df, with_conflicting_columns(make_edge_case_documents_df(spark))
    )


def test_handles_empty_inputs(spark):
    docs_df = make_edge_case_documents_df(spark)
    empty_benchmark_df = create_local_df(spark, [], ITEMS_SCHEMA)
    assert_same_table(drop_contaminated(docs_df, empty_benchmark_df), docs_df)
    benchmark_df = create_local_df(spark, [(0, text(random_words(0, 9)))], ITEMS_SCHEMA)
    assert find_leaks(make_documents_df(spark, []), benchmark_df).collect() == []
