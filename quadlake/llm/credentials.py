"""Detect secrets in text by linking credential components, using only Spark SQL.

A credential has up to three components: an *identifier*, a *secret* and an *endpoint*. *Strong*
patterns are sufficient on their own. Others, such as any 40 Base64 characters or ``user=...``, are
*weak*: they are reported only if a match with a complementary role occurs nearby in the same
*scope*, which is a paragraph or a config file section.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document_key,
    select_keyed_texts,
    valid_text,
)
from quadlake.storage.scratch import stage


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one credential component, matched left to right without overlaps.

    Attributes:
        valid: a validation regex applied to each match. Failing matches are dropped, not retried.
        weak: whether a match is reported only near another match with a complementary role.
    """

    kind: str
    role: str
    pattern: str
    valid: str = ""
    weak: bool = False


_ASSIGNMENT_REGEX = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_CHAR_REGEX = "[A-Za-z0-9+/_.=-]"

BASE_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}{_VALUE_CHAR_REGEX}+",
        valid=rf"\A[A-Za-z_]+{_ASSIGNMENT_REGEX}{_VALUE_CHAR_REGEX}{{6}}",
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", "[0-9a-f]{24,}"),
)

WEAK_PATTERNS = (
    CredentialPattern(
        "linked_key",
        "secret",
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
        valid=r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialPattern(
        "linked_password",
        "secret",
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret(?:_key)?){_ASSIGNMENT_REGEX}[^\s"',;&]{{3,}}""",
        weak=True,
    ),
    CredentialPattern("linked_login", "secret", r"://[^\s:/@]++:[^\s/@]++@", weak=True),
    CredentialPattern(
        "linked_user",
        "identifier",
        r"(?<![A-Za-z])(?i:user(?:_?name|[_\x20]?id)?|uid|login|(?:client|app|key|account)_?id)"
        rf"{_ASSIGNMENT_REGEX}[A-Za-z0-9_.@-]{{2,}}",
        weak=True,
    ),
    CredentialPattern(
        "linked_endpoint",
        "endpoint",
        r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]*+://[^\s"'<>/?#]+"""
        rf"|(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}[A-Za-z0-9_.-]{{3,}}+(?!://)",
        weak=True,
    ),
)

CREDENTIAL_PATTERNS = BASE_PATTERNS + WEAK_PATTERNS

# A blank line, or a line break before a section header such as [default].
_SCOPE_END = CredentialPattern(
    "scope_end", "none", r"\n(?=[\x20\t\r]*+\n|\[[^\]\n]++\])"
)
_SCANNED_PATTERNS = (*CREDENTIAL_PATTERNS, _SCOPE_END)


def _match_pattern(text: Column, rule: CredentialPattern) -> Column:
    """Return each match's gap in characters from the previous match, its length and validity."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(rule.valid).alias("valid"),
        ),
    )


def _pattern_attribute(attribute: str) -> Column:
    return F.lit([getattr(rule, attribute) for rule in _SCANNED_PATTERNS])[
        F.col("rank")
    ]


def _find_credential_matches(texts: DataFrame) -> DataFrame:
    """Return each valid match with its span, scope and ``rank`` (index in `CREDENTIAL_PATTERNS`).

    Texts with no secret or strong match produce no findings, so they are filtered out before the
    full scan. Offsets are running sums of lengths, which keeps the cost linear for long texts.
    """
    text = F.col("text")
    prefilter = F.lit(False)
    for rule in CREDENTIAL_PATTERNS:
        if rule.role == "secret" or not rule.weak:
            prefilter |= text.rlike(rule.pattern)
    matches_by_pattern = F.posexplode(
        F.array(*(_match_pattern(text, rule) for rule in _SCANNED_PATTERNS))
    )
    doc_window = Window.partitionBy("key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pattern_window = doc_window.partitionBy("key", "rank").orderBy("number")
    is_scope_end = F.col("rank") == _SCANNED_PATTERNS.index(_SCOPE_END)
    return (
        texts.filter(prefilter)
        .select(
            F.struct(*DOCUMENT_KEY).alias("key"),
            matches_by_pattern.alias("rank", "matches"),
        )
        .selectExpr("key", "rank", "posexplode(matches) AS (number, match)")
        .select("key", "rank", "number", "match.*")
        .filter("length IS NOT NULL")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(pattern_window))
        .filter("valid")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope", F.count_if(is_scope_end).over(doc_window.orderBy("start", "rank"))
        )
        .filter(~is_scope_end)
        .select("key", "scope", "rank", "start", "end")
    )


def _find_linked_weak_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return weak matches with a complementary match within ``reach`` characters in the same scope.

    The range join is implemented as an equi-join on binned offsets. Matches of one pattern do not
    overlap, so the number of matches per bin is bounded regardless of how many the text contains.
    """
    bin_size = max(reach, 64)
    weak_df = matches_df.filter("weak").selectExpr(
        "*",
        f"explode(sequence((start - {reach}) div {bin_size}, (end + {reach}) div {bin_size})) AS bin",
    )
    partners_df = matches_df.selectExpr(
        "*", f"explode(sequence(start div {bin_size}, end div {bin_size})) bin"
    )
    join_condition = f"""
        part.key = partner.key AND part.scope = partner.scope AND part.bin = partner.bin
        AND partner.start <= part.end + {reach} AND part.start <= partner.end + {reach}
        AND (part.role = 'secret') != (partner.role = 'secret')"""
    linked_df = weak_df.alias("part").join(
        partners_df.alias("partner"), F.expr(join_condition), "left_semi"
    )
    return linked_df.drop("bin")


def with_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add a ``secrets`` array with the (kind, start, end) of each reported match.

    Matches are sorted by start, then by their order in `CREDENTIAL_PATTERNS`. Offsets are in code
    points, and ends are exclusive. Spans of different kinds may overlap. A weak secret requires an
    identifier or endpoint within ``reach`` characters, and a weak identifier or endpoint requires
    a secret.

    Returns one row per input row, regardless of its id. Null and empty texts get an empty array.
    """
    matches_df = stage(_find_credential_matches(select_keyed_texts(docs, valid_text())))
    matches_df = matches_df.withColumns(
        {name: _pattern_attribute(name) for name in ("kind", "role", "weak")}
    )
    sorted_sql = "sort_array(collect_set(struct(start, rank, kind, end)))"
    spans_sql = f"transform({sorted_sql}, s -> struct(s.kind AS kind, s.start AS start, s.end AS end))"
    secrets_df = (
        matches_df.filter("NOT weak")
        .unionByName(_find_linked_weak_matches(matches_df, reach))
        .groupBy("key")
        .agg(F.expr(f"{spans_sql} AS secrets"))
        .select("key.*", "secrets")
    )
    return join_by_document_key(docs, secrets_df).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )
