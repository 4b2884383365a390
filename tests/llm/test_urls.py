"""Tests for URL rules and the template tree. All URLs are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plumeline.llm import queries
from plumeline.llm.queries import URL_RULES
from plumeline.llm.urls import ALLOW, Rule, TemplateTreeParams, classify_urls
from plumeline.operators.relational import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.builders import get_executed_plan, with_conflicting_columns

PAGES_SCHEMA = "url string, is_spam boolean"


def expected_rule_result(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def select_rule_results(classified_df, key_col):
    verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    return classified_df.select(key_col, "host", "path", "rule", verdict)


def test_classifies_provided_pages(spark, given_dir):
    # In the smaller tables a spam host has two to six pages, too few to outweigh the smoothing.
    data_dir = str(Path(given_dir).with_name("sf0.1"))
    classified_df = queries.url_verdicts(spark, data_dir)
    pages = collect_rows(
        pq.read_table(f"{data_dir}/pages.parquet", columns=["page_id", "url"])
    )
    assert_same_rows(
        select_rule_results(classified_df, "page_id"),
        [(i, *expected_rule_result(url)) for i, url in pages],
    )
    is_spam = F.col("host").rlike("casino|bets|ads|pills|adult|spam")
    tree_verdicts_df = (
        classified_df.where("rule IS NULL").select(is_spam, "verdict").distinct()
    )
    assert_same_rows(tree_verdicts_df, [(True, "block"), (False, "allow")])
    assert not re.search("Python|Arrow|Pandas|html", get_executed_plan(classified_df))


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    urls = [
        None,
        None,
        "",
        "example.org/es/",
        "://",
        "x://org/",
        "HTTP://A.Example.ORG/es/É?q#f",
    ]
    urls += [
        "http://example.org",
        "http://notexample.org/es/",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://example.org/en/10",
        "http://example.org/EN/1",
        "http://a.com?x=http://b.org/",
    ]
    urls += [
        "http://É.com/de/\n",
        "http://a.com#/de/",
        "http://a.net//",
        "http://a.net/*/{n}",
    ]
    urls += ["http://a.com/fr/" + "deep/" * 5000, "http://a.net/" + "a1" * 100_000]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [(url, None) for url in urls], PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, tree=TemplateTreeParams(max_depth=2)
    )
    assert_same_rows(
        select_rule_results(classified_df, "url"),
        [(url, *expected_rule_result(url)) for url in urls],
    )
    assert {row[0] for row in classified_df.select("`a.b`").collect()} == {"extra"}
    assert classified_df.where("verdict IN ('allow', 'block')").count() == len(urls)


def test_merges_similar_branches_and_blocks_unlabelled_pages_of_spam_template(spark):
    rows = [
        (f"http://a.net/{section}/{i}", False)
        for section in ("news", "sport")
        for i in range(30)
    ]
    rows += [(f"http://a.net/tag/{'xyz'[i % 3]}{'q' * i}", i > 1) for i in range(25)]
    rows += [("http://a.net/tag/new", None), ("http://a.net/news/77", True)]
    rows += [("http://a.net/tag/ours", None), ("http://b.net/tag/new", None)]
    rules = [Rule(ALLOW, "a.net", "/tag/ours")]
    classified_rows = classify_urls(
        create_local_df(spark, rows, PAGES_SCHEMA), rules, F.col("is_spam")
    ).collect()
    results = {row.url: (row.template, row.verdict) for row in classified_rows}
    assert (
        results["http://a.net/sport/3"]
        == results["http://a.net/news/77"]
        == ("/*/{n}", "allow")
    )
    assert (
        results["http://a.net/tag/new"]
        == results["http://a.net/tag/x"]
        == ("/tag/*", "block")
    )
    assert results["http://a.net/tag/ours"] == ("/tag/*", "allow")
    assert results["http://b.net/tag/new"] == ("/tag/new", "allow")


def test_single_spam_label_does_not_block_deeply_nested_template(spark):
    rows = [(f"http://good.net/{i}", False) for i in range(50)]
    rows += [(f"http://new.net/a/b/{i}", True if i == 0 else None) for i in range(20)]
    classified_df = classify_urls(
        create_local_df(spark, rows, PAGES_SCHEMA), label=F.col("is_spam")
    )
    assert classified_df.where("verdict = 'block'").count() == 0


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(create_local_df(spark, [], PAGES_SCHEMA)).collect() == []
