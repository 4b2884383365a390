"""Tests for the quality classifier, including its accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plumeline.llm import quality, queries
from plumeline.llm.examples import labelled_examples
from plumeline.llm.quality import fit_quality, score_quality
from plumeline.operators.relational import create_local_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents_df,
    random_words,
    text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_junk_text(words):
    """Simulate low-quality text by uppercasing each word and appending exclamation marks."""
    return [f"{word.upper()}!!" for word in words]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        text(random_words(i, 40) if i % 2 else make_junk_text(random_words(i, 40)))
        for i in range(60)
    ]
    return make_documents_df(spark, texts), create_local_df(
        spark, [(i, i % 2) for i in range(60)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality(*corpus, steps=2000)


def test_training_and_scoring_average_the_same_features():
    features = quality._Features.of(
        pa.array([*EDGE_CASE_TEXTS, "a a a b", text(random_words(0, 50))]), 512
    )
    embeddings = np.random.default_rng(0).normal(size=(512, 3))
    bag_means = [weights @ embeddings[indices] for indices, weights in features.bags()]
    assert np.allclose(bag_means, features.means(embeddings))


def test_held_out_accuracy_on_provided_documents(spark, given_dir):
    labels_df = spark.read.parquet(f"{given_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, given_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    accuracy_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy = dict(held_out_df.groupBy("quality").agg(accuracy_expr).collect())
    assert accuracy[0] >= 0.9 and accuracy[1] >= 0.98


def test_subwords_generalize_to_unseen_words_and_full_text_is_scored(spark, model):
    junk_with_clean_prefix = random_words(102, 5000) + make_junk_text(
        random_words(103, 200_000)
    )
    texts = [
        random_words(100, 40),
        make_junk_text(random_words(101, 40)),
        junk_with_clean_prefix,
    ]
    scores = collect_by_id(
        score_quality(make_documents_df(spark, map(text, texts)), model), "score"
    )
    assert scores[0] > 0.8 and scores[1] < 0.2 and scores[2] < 0.2


def test_model_is_invariant_to_partitioning_and_duplicate_rows(corpus, model):
    docs_df, labels_df = corpus
    retrained_model = fit_quality(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df), steps=2000
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_training_sample_respects_row_and_size_limits(corpus):
    examples_df = labelled_examples(*corpus, max_examples=20)
    assert examples_df.count() == 20
    assert (
        700
        < sum(
            map(
                len,
                quality._collect_within_budget(examples_df, 1000)["text"].to_pylist(),
            )
        )
        <= 1000
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_edge_case_documents_df(spark))
    labels_df = create_local_df(
        spark, [(0, 0), (1, 0), (5, 1), (6, 1), (6, None), (None, 1)], LABELS_SCHEMA
    )
    rows = score_quality(docs_df, fit_quality(docs_df, labels_df, steps=200)).collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_empty_training_set_gives_neutral_scores(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality(empty_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(make_documents_df(spark, ["any text"]), model).first().score
        == 0.5
    )
