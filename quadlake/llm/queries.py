"""Predefined reports that each apply one operator to a full table in a corpus folder."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm import credentials, pii
from quadlake.llm.collocations import find_collocations, strongest
from quadlake.llm.corpus import read_table, text_bytes
from quadlake.llm.decontamination import with_leaks
from quadlake.llm.embedding_dedup import with_components
from quadlake.llm.line_rules import FAMILIES, with_rule_report
from quadlake.llm.near_dedup import with_duplicate_clusters
from quadlake.llm.passage_dedup import remove_repeated_passages
from quadlake.llm.quality import with_quality_score
from quadlake.llm.suffix_dedup import remove_repeated_bytes
from quadlake.llm.tokenization import with_token_ids
from quadlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    is_low_quality_page,
)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PHRASES_PER_LANGUAGE = 2000

# Hosts and paths that are allowed or blocked regardless of page content.
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _removal_summary_columns() -> list[Column]:
    return [
        F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    ]


def _span_summary_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for each base kind's count, a hash of the base spans and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, matched items and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        "array_min(leaks.edits) AS min_edits",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report what exact substring deduplication removes from each document.

    Each 50-byte substring is retained only in the first document that contains it.
    """
    docs = read_table(spark, folder, "documents")
    return remove_repeated_bytes(docs).select("doc_id", *_removal_summary_columns())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is retained."""
    docs = read_table(spark, folder, "documents")
    return with_duplicate_clusters(docs).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's same-label edge count, connected component and retention flag."""
    vectors = read_table(spark, folder, "embeddings")
    return with_components(vectors).select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's removed near-duplicate passages (50+ words) and their source IDs."""
    docs = read_table(spark, folder, "documents")
    return remove_repeated_passages(docs).select(
        "doc_id", *_removal_summary_columns(), "source_ids"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of secrets and their associated credential parts in each document."""
    secrets_df = credentials.with_secrets(read_table(spark, folder, "documents"))
    kinds = [pattern.kind for pattern in credentials.BASE_PATTERNS]
    return secrets_df.select("doc_id", *_span_summary_columns("secrets", kinds))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document."""
    pii_df = pii.with_personal_data(read_table(spark, folder, "documents"))
    kinds = [detector.kind for detector in pii.BASE_DETECTORS]
    return pii_df.select("doc_id", *_span_summary_columns("personal_data", kinds))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether it is at least 0.5."""
    scored_df = with_quality_score(read_table(spark, folder, "documents"))
    return scored_df.selectExpr(
        "doc_id", "quality_score", "quality_score >= 0.5 AS kept"
    )


def url_verdicts(
    spark: SparkSession, folder: str, labels: DataFrame | None = None
) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to the labels of pages with its template.

    ``labels`` holds ``page_id`` and ``is_bad`` for a subset of pages, one row per page. If it is
    omitted, every page is labelled heuristically from its own content.
    """
    pages = read_table(spark, folder, "pages")
    is_bad = is_low_quality_page(F.col("html"))
    if labels is not None:
        pages = pages.drop("is_bad").join(labels, "page_id", "left")
        is_bad = F.col("is_bad")
    classified_df = classify_urls(pages, is_bad, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def token_report(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Report each document's token IDs, token count and hashes of the IDs, spans and decoded text.

    The model is loaded from ``tokenizer_folder``, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    model_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE
    )
    return with_token_ids(docs, model_file, decode=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "xxhash64(starts, ends) AS spans_hash",
        "ids",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `token_report` for all documents, without the ``ids`` column."""
    return token_report(read_table(spark, folder, "documents")).drop("ids")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, line filtering results and retention flag."""
    return with_rule_report(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_chars"),
        *(f"n_{family}_lines" for family in FAMILIES),
        F.sha2("cleaned", 256).alias("cleaned_sha256"),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequent phrases with the highest association scores for each language."""
    docs = read_table(spark, folder, "documents")
    return strongest(find_collocations(docs), PHRASES_PER_LANGUAGE)
