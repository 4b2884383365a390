"""Corpus table access and settings shared by the corpus queries and pipeline."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.bpe import Vocabulary
from plumeline.sources.datasets import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class LabelSplit:
    """Train/holdout split for a `labels` column: ids are hashed into `folds`, with one held out."""

    column: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels_df = read_corpus_table(spark, data_dir, "labels").filter(
            ~self.is_held_out()
        )
        return labels_df.select("doc_id", F.col(self.column).alias("label"))


TOXIC = LabelSplit("toxic", folds=5, held_out_fold=0)
QUALITY = LabelSplit("quality", folds=3, held_out_fold=1)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(os.path.join(tokenizer_dir, VOCABULARY_FILE))
