"""Tests for license detection against a brute-force match of every template at every word."""

import re

import pyarrow.parquet as pq
import pytest

from plumeline.llm import queries
from plumeline.llm.licenses import LICENSE_TEMPLATES, LicenseTemplate, scan_licenses
from plumeline.llm.queries import BASE_PHRASES
from tests.compare import assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    random_words,
    text,
    with_conflicting_columns,
)


def brute_force_license_labels(doc_id, doc_text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), doc_text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    def find_matches(templates):
        return [
            (start, template.label)
            for template in templates
            for keywords in [
                [(word, offset) for word, offset, is_key in template.words() if is_key]
            ]
            for start, first_word in enumerate(words)
            if first_word == keywords[0][0]
            and all(words[start + p : start + p + 1] == [w] for w, p in keywords)
        ]

    def format_labels(matches):
        return ",".join(sorted({label for _, label in matches}))

    base_matches = find_matches(BASE_PHRASES)
    start_bounds = [
        agg((start for start, _ in base_matches), default=None) for agg in (min, max)
    ]
    return (
        doc_id,
        len(words),
        len(base_matches),
        *start_bounds,
        format_labels(base_matches),
        format_labels(base_matches + find_matches(LICENSE_TEMPLATES)),
    )


def test_matches_brute_force_on_provided_documents(spark, given_dir):
    findings_df = queries.license_findings(spark, given_dir)
    docs = collect_rows(
        pq.read_table(f"{given_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        findings_df.drop("score"), [brute_force_license_labels(*doc) for doc in docs]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(findings_df))


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc",
        "CC-BY-NC cc cc_by\x00nc",
        "cc by",
        "nc by cc",
        "mit license",
    ]
    texts += [
        "under the MIT licenseé",
        "under the MİT license",
        "under\u00a0the mit license",
    ]
    texts += [
        "Apache License,\nVersion 2.0; apache license version 20",
        "cc by nc " * 20_000,
    ]
    texts += [
        text(random_words(0, 200_000), "under the MIT license"),
        *(t.wording for t in LICENSE_TEMPLATES),
    ]
    docs_df = make_documents_df(spark, texts)
    null_id_df = docs_df.where("doc_id = 9").selectExpr("null", "text")
    docs_df = docs_df.union(docs_df.where("doc_id = 8")).union(null_id_df)
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.license_findings(spark, str(tmp_path))
    assert_same_rows(
        findings_df.drop("score"),
        [brute_force_license_labels(*doc) for doc in collect_rows(docs_df)],
    )
    assert all(
        0 < row.score <= 1 if row.labels else row.score == 0
        for row in findings_df.collect()
    )


def test_key_phrases_are_required_and_optional_words_increase_score(spark):
    template = LicenseTemplate(
        "own", "shared under the [Orchard Licence] of the year [1999]"
    )
    texts = [
        "Shared under the Orchard Licence of the year 1999.",
        "Orchard licence, as issued in 1999",
        "shared under the Orchard Licence of the year 2000",
        "Orchard Licence 1999",
    ]
    scores = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), [template]), "score"
    )
    assert scores[0] == 1 and 0 < scores[1] < 0.6 and scores[2] == scores[3] == 0


def test_handles_empty_inputs_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    assert (
        scan_licenses(make_documents_df(spark, ["cc by nc"]), []).first().labels == []
    )
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("none", "no brackets").words()
