"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of (spark, docs, corpus directory) applied to the full output of the
previous stage. All but the last preserve the input schema, so null ids, extra columns and empty
tables pass through. The first stage drops null and blank texts, and the second drops duplicate
rows. No stage truncates texts, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm.corpus import read_table
from quadlake.llm.decontamination import drop_contaminated
from quadlake.llm.near_dedup import drop_near_duplicates
from quadlake.llm.pii import redact_personal_data
from quadlake.llm.quality import drop_low_quality
from quadlake.llm.queries import token_report
from quadlake.storage.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the same documents."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if that column exists.

    Passwords and access keys are not PII and are left in place; `credentials` detects those.
    """
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and hashes of the ids and decoded text."""
    return token_report(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
