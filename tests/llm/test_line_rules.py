import os
import random
import re
from collections import Counter

import duckdb
import pytest

from quadlake.llm.corpus import read_table
from quadlake.llm.line_rules import (
    BOILERPLATE,
    LineRule,
    QualityRules,
    clean_lines,
    with_rule_report,
)
from quadlake.llm.queries import rule_verdicts
from quadlake.llm.queries_sql import RULE_VERDICTS
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    TextGenerator,
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic web page boilerplate lines, mapped to the rule families each one violates.
BOILERPLATE_LINES = {
    "Home | News | Sport | Weather": {"punctuation", "navigation"},
    "Shop » Garden » Tools.": {"navigation"},
    "Read more...": {"navigation"},
    "BUY!! NOW!! CHEAP!! today.": {"punctuation"},
    "posted by admin": {"punctuation"},
    "one two three four five six seven eight nine ten eleven twelve": {"punctuation"},
    "This site uses cookies. See our Privacy Policy.": {"boilerplate"},
    "Copyright 2020 Example Ltd. All rights reserved.": {"boilerplate"},
}


def counts_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    text_gen, rng = TextGenerator(), random.Random(1)
    fragments = [
        "a",
        "b",
        "é😀",
        "#|",
        "\0",
        "\x1c",
        "\xa0",
        "\n",
        "\r\n",
        "\t",
        "\v",
        *" " * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        "a " * 6,
        "a b c d e\na b c d e",
        "x\n\n \nx\nx\r\n",
        text_gen.text(150_000) * 2,
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(text_gen.text(30), text_gen.text(9)),
    ]
    assert_same_rows(
        with_rule_report(table(spark, rows)).select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counts_by_brute_force(text)) for doc_id, text in rows],
    )


def test_each_rule_family_removes_matching_lines_and_preserves_content(spark):
    text_gen = TextGenerator()
    above = text_gen.text(60)
    below = f"{text_gen.text(40)} We changed our privacy policy and"
    rows = [
        (doc_id, f"{above}\n{line}\n\n{below}")
        for doc_id, line in enumerate(BOILERPLATE_LINES)
    ]
    report = with_rule_report(table(spark, rows)).orderBy("doc_id").collect()
    for row, (line, families) in zip(report, BOILERPLATE_LINES.items(), strict=True):
        all_families = ("punctuation", "navigation", "boilerplate")
        assert {
            family for family in all_families if row[f"n_{family}_lines"]
        } == families, line
        assert (row.cleaned, row.kept) == (f"{above}\n\n{below}", True)
        assert row.lost_chars == len(line.replace(" ", ""))


def test_drops_documents_exceeding_max_lost_percent(spark):
    rules = QualityRules(lines=[LineRule(BOILERPLATE, "x")], max_lost_percent=50)
    article = "a b c d e f g h i j"
    rows = [
        (1, f"{article}\n{'x' * 10}"),
        (2, f"{article}\n{'x' * 11}"),
        (3, f"{article[2:]}\nx"),
    ]
    assert_same_rows(clean_lines(table(spark, rows), rules), [(1, article)])
    with pytest.raises(ValueError, match="family"):
        QualityRules(lines=[LineRule("spelling", "x")])


def test_preserves_columns_handles_empty_input_and_avoids_shuffle(spark, sample_dir):
    docs = with_clashing_columns(
        table(spark, [(1, TextGenerator().text(30))]), "kept", "_review"
    )
    (report_row,), (cleaned_row,) = (
        with_rule_report(docs).collect(),
        clean_lines(docs).collect(),
    )
    assert input_columns_preserved([report_row]) and report_row.kept is True
    assert cleaned_row == docs.first()
    assert (
        with_rule_report(table(spark, [])).isEmpty()
        and clean_lines(table(spark, [])).isEmpty()
    )
    plan = get_physical_plan(clean_lines(read_table(spark, sample_dir, "documents")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_rule_verdicts_match_reference_sql_and_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    verdicts = rule_verdicts(spark, data_dir).collect()
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        assert_same_rows(verdicts, conn.sql(RULE_VERDICTS).fetchall())
        labels = conn.sql(
            f"SELECT doc_id, quality FROM '{data_dir}/labels.parquet'"
        ).fetchall()
    predictions = {row.doc_id: row.kept for row in verdicts}
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in labels
    ) >= 0.97 * len(labels)
