"""URL filtering with allow/block rules, falling back to a tree of path templates.

Each host's paths form a tree with one level per segment. Numbers and IDs in a segment are replaced
with placeholders. At each level, branches are merged into the wildcard `*` if they are rare or
their labels don't differ significantly from those of the sibling with the most labels. A template's
purity is its bad-label rate, smoothed towards that of neighbouring branches. Templates that reach
the purity threshold are blocked, including their unlabelled pages.

Only DataFrame functions are used. Pages are pre-aggregated by host and shape (normalised path)
before the first shuffle, and the tree is built from those counts, so the cost of a large host
depends only on its number of distinct shapes.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import columns_except
from plumeline.operators.relational import join_summary, union_all
from plumeline.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult, pharma, advertising and spam pages.
SPAM_WORDS = (
    """ads adult bets betting casino cialis escort jackpot payday pills poker porn slots
    spam viagra warez xxx""".split()
)

# (regex, placeholder) pairs for the variable parts of a path, applied in order.
PLACEHOLDERS = (
    (r"(?<=/)[^/]{64,}", "{text}"),
    (r"(?<=/)(?=[^/]*[0-9])(?=[^/.]*[a-fA-F])[0-9a-fA-F-]{12,}(?![^/.])", "{id}"),
    (r"[0-9]+", "{n}"),
)

COUNT_COLUMNS = ("pages", "labelled", "bad")
OUTPUT_COLUMNS = ("host", "path", "rule", "shape", "template", "purity", "verdict")


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, matching paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTreeParams:
    """Parameters for building and scoring the template tree.

    A branch with fewer than `min_pages` pages is rare. Two branches differ significantly if their
    bad-label rates are more than `max_deviation` standard errors apart. `smoothing` is the
    pseudocount given to the prior from neighbouring branches when computing purity. Segments at
    depth `max_depth` and beyond are collapsed into one level.
    """

    min_pages: int = 5
    max_deviation: float = 2.0
    smoothing: float = 2.0
    min_purity: float = 0.7
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: Column | None = None,
    tree: TemplateTreeParams = TemplateTreeParams(),
) -> DataFrame:
    """Classify each row's `url`, adding an allow/block `verdict` and the columns that explain it.

    `host` follows the first `://`, with ASCII letters lowercased, and `path` runs from there to `?`
    or `#`. Both are empty if the URL is null or has no `://`. `rule` is the longest matching rule
    (the first one on ties), or null if none matches. `shape` is the path with placeholders,
    `template` is its node in the tree, and `purity` is that template's smoothed bad-label rate.

    The tree is trained on rule verdicts, falling back to `label`: true for a bad page, false for a
    good one, null if unknown. By default a page is bad if its URL contains a spam word.
    """
    host, path = _host(), F.regexp_extract(_url(), r"://[^/?#]*([^?#]*)", 1)
    label = has_spam_word(F.concat(host, path)) if label is None else label
    url_columns = [
        host.alias("host"),
        path.alias("path"),
        _normalise_path(path).alias("shape"),
    ]
    matched_rule = _match_rule(rules)

    labelled_pages = pages.select(*url_columns, label.cast("boolean").alias("label"))
    is_bad = F.coalesce(matched_rule["verdict"] == BLOCK, "label")
    shape_counts = labelled_pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count(is_bad).alias("labelled"),
        F.count_if(is_bad).alias("bad"),
    )
    passthrough_columns = columns_except(pages, OUTPUT_COLUMNS)
    scored_pages = pages.select(*passthrough_columns, *url_columns).join(
        _build_template_tree(materialize(shape_counts), tree), ["host", "shape"]
    )
    tree_verdict = F.when(F.col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    verdict_columns = {
        "rule": matched_rule["name"],
        "verdict": F.coalesce(matched_rule["verdict"], tree_verdict),
    }
    return scored_pages.withColumns(verdict_columns).select(
        *passthrough_columns, *OUTPUT_COLUMNS
    )


def has_spam_word(text: Column) -> Column:
    return text.rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")


def _url() -> Column:
    return F.coalesce("url", F.lit(""))


def _host() -> Column:
    host = F.regexp_extract(_url(), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_path(path: Column) -> Column:
    for pattern, placeholder in PLACEHOLDERS:
        path = F.regexp_replace(path, pattern, placeholder)
    return F.rtrim(path, F.lit("/"))


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching a row's `host` and `path`."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_template_tree(
    shape_counts: DataFrame, tree: TemplateTreeParams
) -> DataFrame:
    """Compute the `template` and `purity` for each `host` and `shape`."""
    segments = F.split("shape", "/", tree.max_depth + 1)
    global_bad_rate = F.try_divide(F.sum("bad"), F.sum("labelled") + tree.smoothing)
    num_levels, prior = shape_counts.agg(
        F.max(F.size(segments)), global_bad_rate
    ).first()
    prior = F.lit(prior or 0.0)

    purity = _smoothed_bad_rate(F.sum("bad"), F.sum("labelled"), prior, tree)
    leaves = join_summary(
        shape_counts, shape_counts.groupBy("host").agg(purity.alias("purity")), ["host"]
    )
    leaves = materialize(leaves.withColumns({"template": F.lit(""), "prior": prior}))
    completed = []
    for level in range(1, num_levels or 1):
        leaves = leaves.withColumn("segment", F.get(segments, level))
        completed.append(leaves.filter(F.isnull("segment")).drop("segment"))
        leaves = materialize(
            _extend_templates(leaves.filter(F.isnotnull("segment")), tree)
        )
    return union_all([leaves, *completed]).select("host", "shape", "template", "purity")


def _extend_templates(leaves: DataFrame, tree: TemplateTreeParams) -> DataFrame:
    """Append each leaf's `segment`, or the wildcard, to its template.

    A node's `prior` is computed from its siblings and its parent's prior. It excludes the node's
    own labels, which would otherwise be counted again at every level.
    """
    parent_key = ["host", "template"]
    branch_key = ["host", "template", "segment"]
    branches = leaves.groupBy(*branch_key).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.max("prior").alias("inherited"),
    )
    branches = materialize(branches)
    parent_stats = branches.groupBy(*parent_key).agg(
        F.max(F.struct("labelled", "bad")).alias("best"),
        F.sum("bad").alias("all_bad"),
        F.sum("labelled").alias("all_labelled"),
    )
    should_merge = (F.col("pages") < tree.min_pages) | (
        _z_statistic(F.col("best")) <= tree.max_deviation
    )
    # A segment is never a lone slash, so "/" is a safe sentinel for the merged branch.
    node = F.when(should_merge, "/").otherwise(F.col("segment"))
    branches = materialize(
        join_summary(branches, parent_stats, parent_key).withColumn("node", node)
    )

    num_bad = F.sum("bad")
    num_labelled = F.sum("labelled")
    sibling_counts = F.max("all_bad") - num_bad, F.max("all_labelled") - num_labelled
    prior = _smoothed_bad_rate(*sibling_counts, F.max("inherited"), tree)
    node_stats = branches.groupBy(*parent_key, "node").agg(
        prior.alias("prior"),
        _smoothed_bad_rate(num_bad, num_labelled, prior, tree).alias("purity"),
        F.count("*").alias("branches"),
    )
    next_segment = (
        F.when(F.col("branches") > 1, "*").otherwise(F.col("segment")).alias("step")
    )
    branch_updates = join_summary(branches, node_stats, [*parent_key, "node"])
    branch_updates = branch_updates.select(*branch_key, "prior", "purity", next_segment)
    extended = join_summary(leaves.drop("prior", "purity"), branch_updates, branch_key)
    template = F.concat_ws("/", "template", "step")
    return extended.withColumn("template", template).drop("segment", "step")


def _smoothed_bad_rate(
    num_bad: Column, num_labelled: Column, prior: Column, tree: TemplateTreeParams
) -> Column:
    """Return the bad-label rate, smoothed towards `prior`."""
    return F.coalesce(
        F.try_divide(num_bad + tree.smoothing * prior, num_labelled + tree.smoothing),
        prior,
    )


def _z_statistic(other: Column) -> Column:
    """Return the absolute two-proportion z statistic of a row against `other`, or 0 if undefined."""
    num_bad = F.col("bad")
    num_labelled = F.col("labelled")
    pooled_rate = F.try_divide(num_bad + other["bad"], num_labelled + other["labelled"])
    inverse_n_sum = F.try_divide(F.lit(1), num_labelled) + F.try_divide(
        F.lit(1), other["labelled"]
    )
    rate_diff = F.try_divide(num_bad, num_labelled) - F.try_divide(
        other["bad"], other["labelled"]
    )
    return F.coalesce(
        F.try_divide(
            F.abs(rate_diff), F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_n_sum)
        ),
        F.lit(0.0),
    )
