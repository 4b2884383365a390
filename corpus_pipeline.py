"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.corpus import TOXIC, read_corpus_table
from plumeline.llm.decontamination import drop_contaminated
from plumeline.llm.near_duplicates import drop_near_duplicates
from plumeline.llm.personal_data import redact_personal_data
from plumeline.llm.queries import tokens_with_checksums
from plumeline.llm.toxicity import drop_toxic, fit_toxicity
from plumeline.scratch import new_scratch_path
from plumeline.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled subset and drop documents scoring 0.5 or higher."""
    return drop_toxic(docs, fit_toxicity(docs, TOXIC.training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating `n_chars` where text changes."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("text") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return redact_personal_data(packed).select(F.inline(F.array(row)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute checksums of its token ids and decoded bytes."""
    return tokens_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
