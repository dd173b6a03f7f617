"""Collocations: phrases whose parts co-occur far more often than expected by chance.

The counts come from `phrase_tree`. Every subphrase of a frequent phrase is also frequent, so
scoring only needs self-joins on that table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlake.llm.corpus import stage_and_release
from quadlake.llm.phrase_tree import (
    MAX_SUFFIXES_PER_GROUP,
    select_text_and_language,
    count_phrases,
)
from quadlake.operators.joins import lookup_join

# Pre-rank each language's phrases in this many buckets so that no single task sorts them all.
_RANKING_PARTITIONS = 512


@dataclass(frozen=True)
class PhraseRule:
    """Criteria for selecting the phrases to score.

    Attributes:
        max_words: maximum phrase length in words; the minimum is two.
        min_count: minimum number of occurrences in one language, including overlapping ones.
        absorb_percent: drop a phrase if a longer phrase containing it has at least this percentage
            of its count.
    """

    max_words: int = 5
    min_count: int = 100
    absorb_percent: int = 100

    def __post_init__(self):
        if not (2 <= self.max_words <= 100 and self.min_count >= 1):
            raise ValueError("max_words must be 2 to 100 and min_count at least 1")


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``percent``% of their count.

    Checking one-word extensions is enough, since no longer extension can be more frequent.
    """
    subphrases_sql = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    extension_counts = (
        candidates.filter("n_words > 2")
        .selectExpr("lang", f"explode(array({subphrases_sql})) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(extension_counts, ["lang", "phrase"], "left")
    return joined.filter(f"longer IS NULL OR 100 * longer < {percent} * a").drop(
        "longer"
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - n_words) AS tail",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits = lookup_join(splits, part_counts, ["lang", part_col])
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    score_sql = "(1000 * cast(a AS decimal(19)) * n) div (cast(l AS decimal(19)) * r)"
    return (
        lookup_join(splits, totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def score_phrases(counts: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Score phrases as `find_collocations` does, using the stored output of `count_phrases`."""
    candidates = counts.filter("n_words >= 2").withColumnRenamed("count", "a")
    return _find_weakest_splits(
        _drop_subsumed_phrases(candidates, absorb_percent), counts
    )


def find_collocations(
    docs: DataFrame,
    rule: PhraseRule = PhraseRule(),
    max_suffixes: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Score every frequent ``phrase`` per ``lang`` across all (text, lang) rows.

    A phrase occurs ``a`` times among the language's ``n`` words. When split in two, its parts occur
    ``l`` and ``r`` times, and its ``score`` is exactly floor(1000 * a * n / (l * r)). The
    lowest-scoring split is used, with ties going to the earliest. Only ASCII letters are
    lowercased, and phrases never span a line break or any of ``.,;:!?``.

    A null language is treated as 'und'. Null and empty texts contribute no words, long texts are
    not truncated, and rows are not deduplicated. Other columns are ignored, and empty input
    produces an empty result.

    Args:
        max_suffixes: the memory budget per task, in suffixes. Does not affect the result.
    """
    counts = count_phrases(
        select_text_and_language(docs), rule.max_words, rule.min_count, max_suffixes
    )
    return score_phrases(stage_and_release(counts), rule.absorb_percent)


def strongest(collocations: DataFrame, top_n: int) -> DataFrame:
    """Rank and keep the ``top_n`` phrases per language by score, then count, then byte order."""

    def take_top_n(df: DataFrame, *partition_cols) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top_n
        )

    bucket = F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTITIONS))
    ranked = take_top_n(take_top_n(collocations, "lang", bucket), "lang")
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", *collocations.drop("lang").columns
    )
