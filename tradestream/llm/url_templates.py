"""URL classification by per-host path templates, using only built-in Spark functions.

Each host's paths form a tree, which is generalised top-down. Numbers and ids are replaced with
wildcards first. Under each node, rare segments become ``*`` if there are enough of them, as do
labelled branches whose bad-page rate does not differ significantly from their siblings'; their
subtrees are then merged. A template is rejected if its smoothed bad-page rate reaches a threshold.
Learning uses counts aggregated by host and path shape, so the cost for a large host depends only
on its number of distinct shapes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.llm.frames import checkpoint_step
from tradestream.operators.combine import lookup_join, union_by_name
from tradestream.storage import release

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?<![A-Za-z0-9])(?=[a-fA-F]*+\d)\p{XDigit}{8,}+(?:-\p{XDigit}{4,12}){0,4}(?![A-Za-z0-9])"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A fixed ``verdict`` for a host and its subdomains, applied to paths with the prefix ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and classifying templates.

    Segments with fewer than ``min_pages`` pages become wildcards if a node has at least
    ``min_variants`` of them. Branches with at least ``min_labels`` labels are merged if they are
    within ``max_deviation`` standard errors of their siblings. Segments from ``max_depth`` onwards
    are treated as one final segment. Purity is the fraction of bad labels after adding a
    ``smoothing`` pseudocount to each class, and templates that reach ``min_purity`` are rejected.
    """

    min_pages: int = 3
    min_variants: int = 8
    min_labels: int = 5
    max_deviation: float = 1.96
    max_depth: int = 8
    smoothing: float = 1.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    ``labels`` has a ``url`` and a boolean ``bad`` for reviewed pages, which need not appear in
    ``pages``; null labels are ignored. The verdict comes from the longest matching rule, falling
    back to the template; unlabelled templates are allowed. A URL that is null or has no ``://``
    gets an empty host and path. Every row is returned and counted, including duplicates. Output
    columns replace existing columns with the same names.
    """
    url = F.col("url").cast("string")
    page_urls = pages.select(*_parse_url_columns(url), F.lit(1).alias("pages"))
    labelled_urls = labels.filter(F.isnotnull("bad")).select(
        *_parse_url_columns(url),
        F.lit(1).alias("labelled"),
        F.col("bad").cast("int").alias("bad"),
    )
    templates = _learn_templates(union_by_name(page_urls, labelled_urls), settings)

    rule_match = match_longest_rule(url, rules).alias("fit")
    output_cols = ("host", "path", "rule", "verdict", "template", "purity")
    parsed_pages = pages.drop(*output_cols).select(
        F.struct("*").alias("page"), *_parse_url_columns(url), rule_match
    )
    template_verdict = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    return (
        parsed_pages.join(templates, ["host", "shape"], "left")
        .withColumns(
            {
                "rule": F.col("fit.rule"),
                "verdict": F.coalesce("fit.verdict", template_verdict),
            }
        )
        .select("page.*", *output_cols)
    )


def match_longest_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return ``(rule, verdict)`` for the longest matching rule (the first on a tie), or null."""
    host, path = _extract_host(url), _path(url)
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _parse_url_columns(url: Column) -> list[Column]:
    shape = F.regexp_replace(
        F.regexp_replace(_path(url), _HEX_ID_PATTERN, "{n}"), r"\d+", "{n}"
    )
    shape = F.array_join(F.array_remove(F.split(shape, "/"), ""), "/")
    return [
        _extract_host(url).alias("host"),
        _path(url).alias("path"),
        shape.alias("shape"),
    ]


def _sum_counts() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]


def _learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``(host, shape, template, purity, rejected)`` for each host and path shape."""
    segments = F.array_remove(F.split("shape", "/", settings.max_depth), "")
    leaves = urls.groupBy("host", "shape").agg(*_sum_counts())
    leaves, _ = checkpoint_step(
        leaves.withColumns({"segments": segments, "template": F.lit("")}), "tree"
    )
    for depth in range(leaves.agg(F.max(F.size("segments"))).first()[0] or 0):
        next_leaves, _ = checkpoint_step(_generalise(leaves, depth, settings), "tree")
        release(leaves)
        leaves = next_leaves

    prior = settings.smoothing
    purity = F.try_divide(F.col("bad") + prior, F.col("labelled") + 2 * prior)
    is_rejected = (F.col("labelled") > 0) & (purity >= settings.min_purity)
    template_stats = leaves.groupBy("host", "template").agg(*_sum_counts())
    template_stats = template_stats.select(
        "host", "template", purity.alias("purity"), is_rejected.alias("rejected")
    )
    shapes = leaves.select("host", "shape", "template")
    templates, _ = checkpoint_step(
        lookup_join(shapes, template_stats, ["host", "template"]), "templates"
    )
    release(leaves)
    return templates


def _generalise(leaves: DataFrame, depth: int, settings: TreeSettings) -> DataFrame:
    """Extend each leaf's ``template`` with its segment at ``depth``, or with a wildcard."""
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    leaves = leaves.withColumn("segment", F.get("segments", depth))
    branches = (
        leaves.filter(F.isnotnull("segment")).groupBy(*branch_keys).agg(*_sum_counts())
    )

    labelled, bad = F.col("labelled"), F.col("bad")
    is_rare = F.greatest("pages", "labelled") < settings.min_pages
    node_stats = branches.groupBy(*node_keys).agg(
        F.count_if(is_rare).alias("variants"),
        F.sum(labelled).alias("all_labelled"),
        F.sum(bad).alias("all_bad"),
    )
    # Two-proportion z-test of a branch against all its siblings, squared to avoid the square root.
    sibling_labelled = F.col("all_labelled") - labelled
    sibling_bad = F.col("all_bad") - bad
    pooled_rate = F.col("all_bad") / F.col("all_labelled")
    variance = pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / sibling_labelled)
    within_tolerance = (
        bad / labelled - sibling_bad / sibling_labelled
    ) ** 2 <= settings.max_deviation**2 * variance
    is_similar = F.when(
        F.least(labelled, sibling_labelled) >= max(settings.min_labels, 1),
        within_tolerance,
    )
    is_variable = is_rare & (F.col("variants") >= settings.min_variants)
    merged_branches = lookup_join(branches, node_stats, node_keys).filter(
        is_variable | is_similar
    )

    next_segment = F.coalesce("wildcard", "segment")
    return (
        lookup_join(
            leaves,
            merged_branches.select(*branch_keys, F.lit("*").alias("wildcard")),
            branch_keys,
            "left",
        )
        .withColumn("template", F.concat_ws("/", "template", next_segment))
        .drop("segment", "wildcard")
    )
