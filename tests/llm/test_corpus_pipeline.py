"""Integration tests for the five pipeline stages. The toxic text and PII are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from plumeline.operators.relational import create_local_df
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.builders import (
    replace_words,
    random_words,
    text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = text(random_words(90, 30))
TEXTS = {
    0: text(random_words(0, 200)),
    1: text(random_words(1, 200), ". You are an idiot."),
    2: text(random_words(1, 200)),
    3: text(replace_words(random_words(0, 200), [100], "x")),
    4: text(random_words(4, 200), BENCHMARK_ITEM),
    5: text(random_words(5, 50), "ann@example.org"),
    6: None,
    7: "",
    None: "a row without an id",
}


def make_corpus_df(spark, texts):
    rows = [
        (i, doc_text, None, "web", len(doc_text) if doc_text else None)
        for i, doc_text in texts.items()
    ]
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))


def write_data_folder(spark, data_dir, texts):
    tables = {
        "documents": make_corpus_df(spark, texts),
        "labels": create_local_df(spark, [], "doc_id long, quality int, toxic int"),
        "benchmark": create_local_df(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, TEXTS)
    texts = dict(TEXTS)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [1, 3, 4]):
        filtered_df = stage(spark, make_corpus_df(spark, texts), data_dir)
        del texts[dropped_id]
        assert_same_table(filtered_df, make_corpus_df(spark, texts))
    redacted_df = corpus_pipeline.redact(spark, make_corpus_df(spark, texts), data_dir)
    assert_same_table(
        redacted_df,
        make_corpus_df(spark, texts | {5: text(random_words(5, 50), "<EMAIL>")}),
    )


@pytest.mark.parametrize("texts", [TEXTS, {}])
def test_output_tokens_decode_to_cleaned_texts(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, texts))
    expected = [
        (
            doc_id,
            hashlib.sha256(
                (doc_text or "").replace("ann@example.org", "<EMAIL>").encode()
            ),
        )
        for doc_id, doc_text in texts.items()
        if doc_id not in (1, 3, 4)
    ]
    checksums = [(doc_id, checksum.hexdigest()) for doc_id, checksum in expected]
    assert_same_rows(result_df.select("doc_id", "decoded_sha256"), checksums)
