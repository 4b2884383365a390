"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators.relational import create_local_df

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "😀 ñ 中文\u00a0İ",
    "same row",
    "same row",
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce no long n-grams in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfglmpqvwz", k=rng.randint(3, 7))) for _ in range(count)
    ]


def text(*parts: str | Sequence[str]) -> str:
    return " ".join(part if isinstance(part, str) else " ".join(part) for part in parts)


def replace_words(
    words: Sequence[str], positions: Iterable[int], prefix: str
) -> list[str]:
    positions = set(positions)
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build documents with null, empty and duplicate texts, and null and duplicate IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (7, "same row"), (None, "no id"), (None, None)]
    return create_local_df(spark, rows, DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or collide with those the operators use."""
    names = (
        """score Label labels matches spans node size key row count host template shape
        section part rank kept other n_words col a.b token_ids""".split()
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def collect_by_id(df: DataFrame, value_col: str, key_col: str = "doc_id") -> dict:
    return dict(df.select(key_col, value_col).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
