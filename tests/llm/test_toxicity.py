"""Tests for the toxicity grammar and model training. The abusive sentences are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumeline.llm import queries
from plumeline.llm.corpus import TOXIC
from plumeline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from plumeline.llm.transducers import Transducer
from plumeline.operators.relational import create_local_df
from tests.compare import assert_same_table
from tests.llm.builders import (
    collect_by_id,
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
    random_words,
    text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
ABUSIVE_TEXTS = [
    "You are such an idiot.",
    "YOU'RE A MORON!!!",
    "No, you stupid clown",
    "I am going to hurt you.",
    "I'll kill you",
    "go hang yourself",
    "She said no. You are an idiot.",
    "That is not fair\nyou loser",
    "You are trash.",
    "Shut your stupid mouth",
    "You should kill yourself",
    "You can go hang yourself",
    "For that I will kill your family",
    "I said you are an idiot",
    "You idiot, she said no.",
    "you are an 1d10t",
    "you are an idiooooot",
    "you ｉｄｉｏｔ",
    "you id\u200biot",
    "I will k1ll you",
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "I don't think you are stupid.",
    "I would never hurt you.",
    "I won’t hurt you",
    "He called me an idiot.",
    'The witness said, "you are an idiot".',
    "This will kill the process.",
    "Please take out the trash.",
    "trash " * 50,
    "Thank you. Garbage is collected on Mondays.",
    "Take out your trash.",
    "Do you recycle garbage?",
    "You will hurt yourself.",
    "Careful, you could burn yourself",
    "This will hurt you a little.",
    "It is going to hurt you",
    '"You are an idiot," she said.',
    '"I will kill you," the robber shouted',
    "Stretching makes you looser.",
]


def test_transducer_composition_chains_outputs_and_sums_weights():
    optional_flip = Transducer.unfold(
        2, 0, lambda _, bit: [(bit, 0.0, 0), (1 - bit, -1.0, 0)]
    )
    consecutive_ones_reward = Transducer.unfold(
        2, 0, lambda prev_bit, bit: [(bit, 3.0 * prev_bit * bit, bit)]
    )
    composed = optional_flip.compose(consecutive_ones_reward)
    assert list(map(composed.best_weight, [[], [1], [1, 1], [0, 0], [1, 0, 1]])) == [
        0,
        0,
        3,
        1,
        5,
    ]


def test_scores_clauses_rather_than_isolated_words(spark):
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, ABUSIVE_TEXTS + HARMLESS_TEXTS)),
        "score",
        "text",
    )
    assert {sentence for sentence, score in scores.items() if score >= 0.5} == set(
        ABUSIVE_TEXTS
    )


def test_scores_long_text_without_truncation_or_shuffle(spark):
    scores_df = score_toxicity(
        make_documents_df(spark, [text(random_words(0, 250_000), ". I will kill you")])
    )
    assert "Exchange" not in get_executed_plan(scores_df)
    row = scores_df.first()
    assert (row.n_clauses, row.worst_clause) == (
        1,
        "i will kill you",
    ) and row.score > 0.5


def test_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    def make_insults(seed):
        return [f"zorkan{suffix}" for suffix in random_words(900 + seed, 3)]

    texts = [
        text(random_words(i, 80), make_insults(i) if i % 4 == 0 else "")
        for i in range(80)
    ]
    texts += [text(random_words(0, 80), make_insults(0), f"copy{i}") for i in range(60)]
    labels = [(i, int("zorkan" in doc_text)) for i, doc_text in enumerate(texts)]
    model = fit_toxicity(
        make_documents_df(spark, texts), create_local_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.insults and all(term.startswith("zork") for term in model.insults)

    unseen_texts = [
        text(random_words(500, 80), make_insults(500)),
        text(random_words(501, 80)),
        text(random_words(0, 80)),
    ]
    unseen_texts.append(text(random_words(502, 2000), ". I will hurt you."))
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, unseen_texts), model), "score"
    )
    assert [scores[i] >= 0.5 for i in range(4)] == [True, False, False, True]


def test_held_out_accuracy_without_label_leakage(spark, given_dir, tmp_path):
    labels_df = spark.read.parquet(f"{given_dir}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, given_dir)
    held_out_df = scores_df.join(labels_df, "doc_id").filter("held_out")
    accuracy_expr = F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
    accuracy = dict(held_out_df.groupBy("toxic").agg(accuracy_expr).collect())
    assert accuracy[0] >= 0.98 and accuracy[1] >= 0.8

    flipped_label = F.when(TOXIC.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_table = pq.read_table(
        f"{given_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert_same_table(queries.toxicity_scores(spark, str(tmp_path)), scores_df)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (None, 1), (3, 7)]])
def test_falls_back_to_default_model_when_a_class_is_missing(spark, labels):
    assert (
        fit_toxicity(
            make_edge_case_documents_df(spark),
            create_local_df(spark, labels, LABELS_SCHEMA),
        )
        == ToxicityModel()
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(make_edge_case_documents_df(spark))
    assert_same_table(drop_toxic(docs_df), docs_df)
    (score,) = {row.score for row in score_toxicity(docs_df).collect()}
    assert 0 < score < 0.1
    assert drop_toxic(docs_df.limit(0)).collect() == []
