import random
import re
from collections import Counter
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from quadlake.llm import url_filter
from quadlake.llm.queries import URL_RULES, url_verdicts
from quadlake.llm.url_filter import TemplateSettings, classify_urls, is_low_quality_page
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    TextGenerator,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

PAGE_SCHEMA = "url string, is_spam boolean"


def test_longest_matching_rule_takes_precedence(strained):
    deep_path = "/x" * 5000
    cases = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        (
            "http://Example.COM/en/1?a=/b#c",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://É.example.com/EN/", "É.example.com", "/EN/", "com/", "allow"),
        (
            "://www.example.com/en/\n",
            "www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://net/es/x://y.com/", "net", "/es/x://y.com/", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.net#/fr/", "a.net", "", None, "allow"),
        (f"http://a.org{deep_path}", "a.org", deep_path, None, "allow"),
    ]
    pages_df = table(strained, [(case[0], None) for case in cases], PAGE_SCHEMA)
    pages_df = with_clashing_columns(
        pages_df, "host", "rule", "verdict", "template", "bad"
    )
    actual = classify_urls(pages_df, F.col("is_spam"), URL_RULES).collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.verdict) for r in actual], cases
    )
    assert input_columns_preserved(actual)


def test_learns_templates_per_host_without_python_udfs(spark, monkeypatch):
    plans, original_stage = [], url_filter.stage
    monkeypatch.setattr(
        url_filter,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
    )
    branches = [
        ("a.org/news/{}.html", [False] * 30, "/news/{n}.html", "allow"),
        ("a.org/tag/{name}", [True] * 20 + [None] * 5, "/tag/*", "block"),
        ("a.org/new/{}", [True] * 3, "/new/{n}", "allow"),
        ("a.org/file/0123456789ab{}", [None] * 4, "/file/{id}", "allow"),
        ("b.org/tag/{name}", [False] * 10, "/tag/*", "allow"),
        ("c.org/de/{}", [True] * 5, "/{any}/{n}", "block"),
        ("c.org/fr/{}", [True] * 5, "/{any}/{n}", "block"),
        ("d.org/de/{}", [True] * 5, "/de/{n}", "allow"),
        ("e.com/tag/{name}", [True] * 20, "/tag/*", "allow"),
    ]
    cases = [
        ("http://" + pattern.format(i, name="z" * (i + 1)), label, *expected)
        for pattern, labels, *expected in branches
        for i, label in enumerate(labels)
    ]
    pages_df = table(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    result_df = classify_urls(pages_df, F.col("is_spam"), URL_RULES)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        str([*plans, get_physical_plan(result_df)]),
    )
    assert_same_rows(result_df.select("url", "is_spam", "template", "verdict"), cases)


def templates_by_brute_force(pages, settings=TemplateSettings()):
    """Yield (template, purity) for each (path, label) pair from a single host."""
    segments_by_path = {
        path: re.sub("[0-9]+", "{n}", path).split("/")[1:] for path, _ in pages
    }
    support = Counter(
        pair for segments in segments_by_path.values() for pair in enumerate(segments)
    )
    segments_by_path = {
        path: [
            s if support[depth, s] >= settings.min_support else "*"
            for depth, s in enumerate(segments)
        ]
        for path, segments in segments_by_path.items()
    }
    nodes = {
        path: [tuple(segments[: i + 1]) for i in range(len(segments))]
        for path, segments in segments_by_path.items()
    }
    labelled_pages = [page for page in pages if page[1] is not None]
    labels_by_node = {}
    for node in set().union(*nodes.values()):
        labels = [is_bad for path, is_bad in labelled_pages if node in nodes[path]]
        if len(labels) >= settings.min_labels:
            labels_by_node[node] = labels

    def is_similar_to_siblings(node):
        labels = labels_by_node[node]
        pooled_labels = [
            is_bad
            for other in labels_by_node
            if other[:-1] == node[:-1]
            for is_bad in labels_by_node[other]
        ]
        variance = (
            fmean(pooled_labels)
            * (1 - fmean(pooled_labels))
            * (1 / len(labels) - 1 / len(pooled_labels))
        )
        return (
            fmean(labels) - fmean(pooled_labels)
        ) ** 2 <= settings.max_z**2 * variance

    merge_candidates = list(filter(is_similar_to_siblings, labels_by_node))
    merged_nodes = {a for a, b in permutations(merge_candidates, 2) if a[:-1] == b[:-1]}
    templates = {
        path: "/"
        + "/".join(
            "{any}" if node in merged_nodes else node[-1] for node in nodes[path]
        )
        for path in nodes
    }
    for path, _ in pages:
        labels = [
            is_bad
            for other, is_bad in labelled_pages
            if templates[other] == templates[path]
        ]
        smoothed_bad_count = sum(labels) + settings.prior_bad * settings.prior_weight
        yield templates[path], smoothed_bad_count / (
            len(labels) + settings.prior_weight
        )


def test_random_paths_match_brute_force_and_supplied_labels_block_template(
    spark, tmp_path
):
    rng, pages, expected = random.Random(0), [], []
    bad_rates = {"news": 0.1, "blog": 0.1, "shop": 0.3, "casino": 0.95}
    for host, count in (("a.org", 400), ("b.org", 60), ("c.org", 8)):
        host_pages = []
        for section in rng.choices(list(bad_rates), k=count):
            segments = ["x", "y", f"p{rng.randrange(99)}", "z" * rng.randrange(1, 60)]
            path = "/".join(["", section, *rng.choices(segments, k=rng.randrange(4))])
            host_pages.append(
                (
                    path,
                    None if rng.random() < 0.2 else rng.random() < bad_rates[section],
                )
            )
        pages += [(f"http://{host}{path}", label) for path, label in host_pages]
        expected += templates_by_brute_force(host_pages)
    rows = [(i, *page) for i, page in enumerate(pages)]
    pages_df = table(spark, rows, "page_id long, url string, is_bad boolean")
    pages_df.drop("is_bad").write.parquet(f"{tmp_path}/pages.parquet")
    actual = sorted(
        url_verdicts(spark, str(tmp_path), pages_df.drop("url").dropna()).collect()
    )
    assert [(row.template, pytest.approx(row.purity)) for row in actual] == expected
    assert any("{any}" in row.template for row in actual)
    assert {row.path.split("/")[1] for row in actual if row.verdict == "block"} == {
        "casino"
    }


def test_labels_pages_by_visible_text(spark):
    text = TextGenerator().text(80)
    # The last three pages are deliberately low quality.
    cases = {
        None: None,
        "<p>too short</p>": None,
        f"<script>{'a || b; ' * 200}</script><p>{text}</p>": False,
        f"<p>{TextGenerator().text(100_000)}</p>": False,
        f"<p>{text.upper()}</p>": True,
        f"<p>{text.replace(' ', ' | ')}": True,
        "<b>buy</b> now " * 50: True,
    }
    pages_df = table(spark, zip(cases), "html string")
    assert_same_rows(
        pages_df.select("html", is_low_quality_page(F.col("html"))), cases.items()
    )


def test_handles_empty_table_without_rules(spark):
    assert (
        classify_urls(table(spark, [], PAGE_SCHEMA), F.col("is_spam")).collect() == []
    )
