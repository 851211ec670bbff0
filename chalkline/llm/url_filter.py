"""Allow or block URLs using explicit rules, falling back to a tree of path templates.

Each host has a tree of path segments. Numbers and identifiers become wildcards, and siblings with
similar label distributions are merged, so a few labels generalize to many pages. A node splits at
the first level where its labelled branches differ, with no depth limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from chalkline.functions.expressions import double, case_when, literal, lookup
from chalkline.llm.corpus import ascii_lower
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import RollingCheckpoint, settle

_COUNT_AGGREGATES = {"n_labelled": "sum(n_labelled)", "n_wanted": "sum(n_wanted)"}
# A node ID encodes the splits leading to it: each split's level, plus the band if significant.
_NODE_KEY = ["host", "node"]
# Paths never contain "?", so it serves as an end-of-path sentinel, treated as a regular branch.
_PATH_SEGMENTS = "split(shape || '/?', '/')"


class UrlRule(NamedTuple):
    """A `verdict` (allow or block) for URLs on `host` or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring URL templates.

    A branch is split from its siblings if its positive label rate differs from theirs by more than
    `min_z` standard errors. Split branches are grouped into `n_bands` bins by that rate. A
    template's purity is its rate, smoothed toward its parent's purity by a `smoothing` pseudocount.
    """

    min_purity: float = 0.5
    smoothing: float = 5.0
    min_z: float = 2.58
    n_bands: int = 5


def has_min_visible_words(html: str, min_words: int = 75) -> str:
    """Return a SQL predicate for labelling pages that have at least `min_words` visible words."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"
    visible_text = f"regexp_replace({html}, {literal(markup_pattern)}, ' ')"
    return rf"regexp_count({visible_text}, r'\pL++') >= {min_words}"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify pages with columns page_id, url and `wanted` (boolean; null if unlabelled).

    Returns page_id, host, path, rule, verdict, template and purity for each row. The longest
    matching rule applies, with block taking precedence over allow on ties. If no rule matches, a
    page is blocked when its template's purity is below `settings.min_purity`.

    A url that is null or lacks `://` gets an empty host and path. Paths are never truncated by
    length or depth. Without labels, every purity is 0.5. Duplicate rows are each counted and
    returned, other columns are ignored, and empty input produces empty output.
    """
    parsed = project(
        pages.select("page_id", "url", "wanted"),
        "page_id",
        "wanted",
        authority="coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')",
        path="coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '')",
    )
    derived_columns = {
        "host": ascii_lower("authority"),
        "shape": _path_pattern_expr("path"),
    }
    normalized = settle(project(parsed, "page_id", "wanted", "path", **derived_columns))
    templates = learn_templates(normalized, settings).hint("merge")
    with_rules = project(
        join_lookup(normalized, templates, ["host", "shape"]),
        "*",
        rule=_longest_match_expr(rules),
    )
    verdict_by_rule = {
        rule.host.lower() + rule.path: rule.verdict for rule in sorted(rules)
    }
    fallback_expr = f"IF(purity < {double(settings.min_purity)}, 'block', 'allow')"
    verdict_expr = (
        f"{lookup('rule', verdict_by_rule, otherwise=fallback_expr)} AS verdict"
    )
    return with_rules.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr, "template", "purity"
    )


def learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the template and purity per (host, shape). Each iteration splits all eligible nodes."""
    label_counts = {"n_labelled": "count(wanted)", "n_wanted": "count_if(wanted)"}
    patterns = settle(aggregate(pages, ["host", "shape"], **label_counts))
    totals = aggregate(patterns, [], **_COUNT_AGGREGATES).first()
    prior = ((totals.n_wanted or 0) + 1) / ((totals.n_labelled or 0) + 2)
    roots = project(patterns, "*", node="''", depth="0", purity=double(prior))
    checkpoint = RollingCheckpoint(pages.sparkSession)
    patterns = checkpoint.settle(_with_node_purity(roots, settings))
    while not (
        splits := settle(_select_first_splits(patterns.filter("is_new"), settings))
    ).isEmpty():
        with_level = join_lookup(
            patterns, splits.select(*_NODE_KEY, "level").distinct(), _NODE_KEY
        )
        to_split = project(
            with_level.filter("level IS NOT NULL"),
            "*",
            segment=f"get({_PATH_SEGMENTS}, level)",
        )
        children = project(
            join_lookup(to_split, splits, [*_NODE_KEY, "level", "segment"]),
            *("host", "shape", "purity", *_COUNT_AGGREGATES),
            node="node || '/' || concat_ws(':', string(level), string(band))",
            depth="level",
        )
        leaves = project(
            with_level.filter("level IS NULL"),
            "* EXCEPT (level, is_new)",
            is_new="false",
        )
        patterns = checkpoint.settle(
            union_by_name([leaves, _with_node_purity(children, settings)])
        )
    return join_lookup(patterns, _build_url_templates(patterns), _NODE_KEY).select(
        "host", "shape", "template", "purity"
    )


def _with_node_purity(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace the inherited parent purity of each path pattern with that of its new node."""
    nodes = aggregate(patterns, _NODE_KEY, inherited="max(purity)", **_COUNT_AGGREGATES)
    purities = project(
        nodes,
        *_NODE_KEY,
        purity=_smoothed_rate_expr("inherited", settings),
        is_new="true",
    )
    return join_lookup(patterns.drop("purity"), purities, _NODE_KEY)


def _select_first_splits(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each node's significant branches and their `band` at the first `level` that has any."""
    sibling_key = [*_NODE_KEY, "level"]
    explode_expr = f"posexplode({_PATH_SEGMENTS}) AS (level, segment)"
    segments = project(
        patterns.filter("n_labelled > 0"),
        *_NODE_KEY,
        "depth",
        *_COUNT_AGGREGATES,
        explode_expr,
    )
    branches = aggregate(
        segments.filter("level > depth"), [*sibling_key, "segment"], **_COUNT_AGGREGATES
    )
    totals = aggregate(
        branches,
        sibling_key,
        all_labelled="sum(n_labelled)",
        all_wanted="sum(n_wanted)",
    )
    # Two-proportion z-test of each branch against its siblings, in squared form.
    pooled_rate = "(all_wanted / all_labelled)"
    sibling_share = "(1 - n_labelled / all_labelled)"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * n_labelled * {sibling_share}"
    is_significant = f"pow(n_wanted - {pooled_rate} * n_labelled, 2) > {settings.min_z**2} * {variance}"
    band_expr = f"least(int({settings.n_bands} * n_wanted / n_labelled), {settings.n_bands - 1})"
    significant = join_lookup(branches, totals, sibling_key).filter(
        f"n_labelled < all_labelled AND {is_significant}"
    )
    candidates = project(significant, *sibling_key, "segment", band=band_expr)
    return join_lookup(
        candidates,
        aggregate(candidates, _NODE_KEY, level="min(level)"),
        sibling_key,
        "left_semi",
    )


def _build_url_templates(patterns: DataFrame) -> DataFrame:
    """Merge each node's path patterns into one template, ending in `**` if their depths differ."""
    paths = project(patterns, *_NODE_KEY, segments="split(shape, '/')")
    depth_ranges = aggregate(
        paths, _NODE_KEY, shortest="min(size(segments))", longest="max(size(segments))"
    )
    segments = project(
        join_lookup(paths, depth_ranges, _NODE_KEY),
        *_NODE_KEY,
        "posexplode(slice(segments, 1, shortest)) AS (level, segment)",
        tail="IF(longest > shortest, '/**', '')",
    )
    distinct_segments = segments.distinct()
    levels = aggregate(
        distinct_segments,
        [*_NODE_KEY, "tail", "level"],
        example="min(segment)",
        n="count(*)",
    )
    name_expr = case_when(
        ("n = 1", "example"),
        ("NOT contains(node, format_string('/%d:', level))", "'*'"),
        otherwise="format_string('{%s and %d more}', example, n - 1)",
    )
    sorted_names = f"sort_array(collect_list(struct(level, {name_expr} AS name))).name"
    template_parts = aggregate(levels, [*_NODE_KEY, "tail"], names=sorted_names)
    return project(template_parts, *_NODE_KEY, template="concat_ws('/', names) || tail")


def _smoothed_rate_expr(prior: str, settings: TreeSettings) -> str:
    prior_weight = double(settings.smoothing)
    return f"(n_wanted + {prior_weight} * {prior}) / (n_labelled + {prior_weight})"


def _path_pattern_expr(path: str) -> str:
    """Return SQL that replaces long hexadecimal tokens in `path` with {id} and numbers with {n}."""
    hex_id_pattern = r"\b(?=[-a-fA-F]*+\d)(?=[-\d]*+[a-fA-F])[-\da-fA-F]{16,}+(?!\w)"
    without_ids = (
        f"regexp_replace({path}, {literal(f'(?<!-){hex_id_pattern}')}, '{{id}}')"
    )
    return f"regexp_replace({without_ids}, '[0-9]+', '{{n}}')"


def _longest_match_expr(rules: Sequence[UrlRule]) -> str:
    if unknown_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"unknown verdicts: {sorted(unknown_verdicts)}")
    cases = (
        (
            f"endswith('.' || host, {literal('.' + rule.host.lower())}) "
            f"AND startswith(path, {literal(rule.path)})",
            literal(rule.host.lower() + rule.path),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    )
    return case_when(*cases, otherwise="string(NULL)")
