"""Sample a bounded set of labelled documents for training a classifier."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, with_computed_columns
from plumeline.llm.words import Words
from plumeline.operators.relational import deduplicate_by_key
from plumeline.scratch import materialize


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` materialized rows of `draw` (a random sort key), `label`, `text`.

    `labels` has `doc_id` and `label`. Null ids and labels other than 0 and 1 are ignored, and a
    document with both labels gets 1. Sampling depends only on the ids. Within a label, texts are
    deduplicated by their minimum and maximum shingle hash, so that the classifier does not overfit
    to the words of a heavily duplicated text.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = deduplicate_by_key(
        texts.join(F.broadcast(sampled_labels), "doc_id"), ["draw"], [F.col("text")]
    )
    keyed_examples = with_computed_columns(
        examples, "text", _min_max_shingles, "least long, greatest long"
    )
    examples = materialize(keyed_examples)

    def first_draw_per_key(key: str) -> DataFrame:
        return (
            examples.groupBy("label", key)
            .agg(F.min("draw").alias("draw"))
            .select("draw")
        )

    retained_draws = F.broadcast(
        materialize(
            first_draw_per_key("least").intersect(first_draw_per_key("greatest"))
        )
    )
    return examples.join(retained_draws, "draw").select("draw", "label", "text")


def _min_max_shingles(texts: pa.Array) -> Columns:
    shingle_sets = [
        shingles.view("int64") for shingles in Words.of(texts).shingle_sets(5)
    ]
    return {
        name: [shingles[index] if len(shingles) else None for shingles in shingle_sets]
        for name, index in (("least", 0), ("greatest", -1))
    }
