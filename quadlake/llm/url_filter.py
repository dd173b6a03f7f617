"""Classify URLs by explicit rules and by path templates learned per host, using only Spark SQL.

A host's paths form a tree with one node per prefix of segments. Three steps turn it into templates:

1. Variable segments become wildcards: numbers and ids by pattern, and any segment that occurs in
   too few of the host's paths at that depth.
2. Sibling branches merge when a two-proportion test finds no significant difference in labels.
3. A template is blocked if its fraction of bad labels is high even after smoothing, so a few bad
   pages are not enough to block it. The verdict also applies to unlabelled pages.

Every count uses partial aggregation before its shuffle, and every join against one is a lookup join
that adaptive query execution can split, so the input may be arbitrarily skewed by host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.llm.corpus import left_join_by_key, apply_session_defaults
from quadlake.operators.joins import lookup_join
from quadlake.storage.scratch import stage

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_OPAQUE_ID_PATTERN = r"\A(?=[^0-9]*[0-9])[0-9a-fA-F-]{12,}(?=\.|\z)"


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and blocking templates.

    Attributes:
        min_support: the minimum number of distinct paths for a segment to remain literal.
        min_labels: the minimum number of labels for a branch to merge with its siblings.
        max_z: branches merge if their fraction of bad labels is within this many standard errors.
        prior_bad, prior_weight: the bad fraction and the pseudo-count of the smoothing prior.
        min_purity: the smoothed fraction of bad labels at or above which a template is blocked.
    """

    min_support: int = 3
    min_labels: int = 5
    max_z: float = 2.0
    prior_bad: float = 0.2
    prior_weight: float = 4.0
    min_purity: float = 0.7


def _extract_host() -> Column:
    host = F.regexp_extract(F.col("url").cast("string"), _HOST_AND_PATH_PATTERN, 1)
    return F.coalesce(F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), F.lit(""))


def _path() -> Column:
    return F.coalesce(
        F.regexp_extract(F.col("url").cast("string"), _HOST_AND_PATH_PATTERN, 2),
        F.lit(""),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching ``host`` and ``path``, breaking ties by input order."""
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in sorted_rules))
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = F.filter(
        rule_array.cast("array<struct<verdict: string, host: string, path: string>>"),
        lambda rule: host.endswith(F.concat(F.lit("."), rule.host))
        & path.startswith(rule.path),
    )
    return F.get(matches, 0)


def _generalise_segments(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return one row per path and depth, with the ``segment`` or wildcard, its node and parent."""
    normalised = F.regexp_replace(
        F.regexp_replace("segment", _OPAQUE_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = paths.selectExpr(
        "path_id",
        "xxhash64(host) AS tree",
        "labelled",
        "bad",
        "posexplode(array_remove(split(path, '/'), '')) AS (depth, segment)",
    ).withColumn("segment", normalised)
    segment_key = ["tree", "depth", "segment"]
    frequent = (
        segments.groupBy(*segment_key)
        .count()
        .filter(F.col("count") >= settings.min_support)
    )
    prefix_window = Window.partitionBy("path_id").orderBy("depth")
    # Identify nodes by a running hash, since materialising every prefix of a path is quadratic.
    return (
        lookup_join(segments, frequent, segment_key, "left")
        .withColumn("segment", F.expr("if(count IS NULL, '*', segment)"))
        .withColumn("node", F.bit_xor(F.xxhash64(*segment_key)).over(prefix_window))
        .withColumn("parent", F.col("node").bitwiseXOR(F.xxhash64(*segment_key)))
        .drop("count")
    )


def _find_mergeable_nodes(segments: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Find sets of two or more siblings whose bad-label rates match the pooled sibling rate."""
    parent_key = ["tree", "parent"]
    branches = (
        segments.groupBy(*parent_key, "node")
        .agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        .filter(F.col("labelled") >= max(settings.min_labels, 1))
    )
    pooled_stats = branches.groupBy(*parent_key).agg(
        F.sum("labelled").alias("all_labelled"),
        F.expr("sum(bad) / sum(labelled) AS pooled"),
    )
    variance = "pooled * (1 - pooled) * (1 / labelled - 1 / all_labelled)"
    candidates = lookup_join(branches, pooled_stats, parent_key).filter(
        f"pow(bad / labelled - pooled, 2) <= {settings.max_z**2} * {variance}"
    )
    merge_groups = candidates.groupBy(*parent_key).count().filter("count > 1")
    return lookup_join(candidates, merge_groups, parent_key).selectExpr(
        "node", "true AS merged"
    )


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return the ``template`` and its smoothed ``purity`` for each distinct ``host`` and ``path``.

    ``is_bad`` is the label for each row of ``pages``, or null for unlabelled rows.
    """
    paths = stage(
        apply_session_defaults(pages)
        .select(
            _extract_host().alias("host"), _path().alias("path"), is_bad.alias("is_bad")
        )
        .groupBy("host", "path")
        .agg(F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
        .withColumn("path_id", F.monotonically_increasing_id())
    )
    segments = stage(_generalise_segments(paths, settings))
    parts_sql = "sort_array(collect_list(struct(depth, if(merged, '{any}', segment) AS step))).step"
    templates = (
        lookup_join(segments, _find_mergeable_nodes(segments, settings), "node", "left")
        .groupBy("path_id")
        .agg(F.expr(f"array_join({parts_sql}, '/') AS template"))
    )
    template = F.concat_ws("", F.lit("/"), "template")
    templated = stage(
        paths.join(templates, "path_id", "left").withColumn("template", template)
    )
    smoothed_bad = F.sum("bad") + settings.prior_bad * settings.prior_weight
    purities = templated.groupBy("host", "template").agg(
        F.try_divide(smoothed_bad, F.sum("labelled") + settings.prior_weight).alias(
            "purity"
        )
    )
    scored = lookup_join(templated, purities, ["host", "template"])
    return scored.select("host", "path", "template", "purity")


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict`` to every row.

    The verdict comes from the longest matching rule, falling back to the template. The host runs
    from the first ``://`` to a ``/``, ``?`` or ``#`` and is lowercased; the path continues to a
    ``?`` or ``#``. Both are empty for a null ``url`` or one without ``://``, and such rows share
    one template. A template without labels is allowed, and duplicate rows each count as a label.
    Very long URLs are not truncated. Existing columns with the same names are replaced.
    """
    templates = learn_templates(pages, is_bad, settings)
    template_lookup = templates.selectExpr(
        "struct(host, path) AS key", "template", "purity"
    )
    parsed = pages.withColumns({"host": _extract_host(), "path": _path()})
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return (
        left_join_by_key(parsed, F.struct("host", "path"), template_lookup)
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumn("verdict", F.coalesce(F.col("rule")["verdict"], template_verdict))
        .withColumn("rule", F.concat(F.col("rule")["host"], F.col("rule")["path"]))
    )


def is_low_quality_page(html: Column, min_words: int = 20) -> Column:
    """Flag pages whose visible text has excessive upper case, symbols or word repetition.

    Returns null for a page with fewer than ``min_words`` visible words. Pages are never truncated.
    """
    markup_pattern = r"(?s)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"
    words = F.array_remove(
        F.split(F.regexp_replace(html, markup_pattern, " "), r"\s+"), ""
    )

    def classify(tokens: Column) -> Column:
        n_noisy = F.size(
            F.filter(tokens, lambda word: word.rlike(r"[|#$%*]|&&|!!|\p{Lu}{3}"))
        )
        repetitive = F.size(F.array_distinct(tokens)) < 3 * F.sqrt(F.size(tokens))
        return F.when(
            F.size(tokens) >= min_words, (n_noisy > 0.25 * F.size(tokens)) | repetitive
        )

    return F.transform(F.array(words), classify)[0]
