"""Queries that run each operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.bpe import encode_texts
from plumeline.llm.chat import format_conversations
from plumeline.llm.corpus import (
    QUALITY,
    TOXIC,
    LabelSplit,
    read_corpus_table,
    load_standard_vocabulary,
)
from plumeline.llm.decontamination import find_leaks
from plumeline.llm.licenses import LICENSE_TEMPLATES, LicenseTemplate, scan_licenses
from plumeline.llm.near_duplicates import near_duplicate_groups
from plumeline.llm.neighbours import nearest_neighbours
from plumeline.llm.personal_data import find_personal_data
from plumeline.llm.quality import fit_quality, score_quality
from plumeline.llm.toxicity import fit_toxicity, score_toxicity
from plumeline.llm.urls import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Licence phrases and PII kinds whose individual matches are counted in the reports.
BASE_PHRASES = (
    LicenseTemplate("mit", "[under the mit license]"),
    LicenseTemplate("apache-2", "[apache license version 2]"),
    LicenseTemplate("cc-by-nc", "[cc by nc]"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), count=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, TOXIC.training_labels(spark, data_dir))
    )
    return scored_df.select(*_prediction_columns(TOXIC), "n_clauses", "worst_clause")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out one third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, fit_quality(docs, QUALITY.training_labels(spark, data_dir))
    )
    return scored_df.select(*_prediction_columns(QUALITY))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups by linking documents that share 85% of their 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups_df = near_duplicate_groups(docs, width=3, similarity=0.85)
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans included in the loss."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or template."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with the documents containing at least half its 5-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with the count and positions of base phrase matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(docs, BASE_PHRASES + LICENSE_TEMPLATES).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a checksum for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with checksums of its token ids and decoded bytes."""
    return tokens_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokens_with_checksums(docs: DataFrame) -> DataFrame:
    """Encode and decode with the standard vocabulary, returning the token ids and two checksums."""
    ids_string = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_texts(docs, load_standard_vocabulary(), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _prediction_columns(split: LabelSplit) -> list[Column]:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        split.is_held_out().alias("held_out"),
        F.col("score"),
        predicted,
    ]
