"""DuckDB reference queries that define the expected output of some corpus reports."""

from quadlake.llm.line_rules import BOILERPLATE, LINE_RULES, NAVIGATION, PUNCTUATION


def _violates_rule_sql(family: str) -> str:
    """Build a SQL predicate on ``line`` and ``n_words`` that detects violations of a rule family."""
    conditions = [
        f"n_words <= {rule.max_words or 'n_words'} AND 100 * len(regexp_extract_all(line,"
        f" $pattern${rule.pattern}$pattern$)) > {rule.percent} * n_words"
        for rule in LINE_RULES
        if rule.family == family
    ]
    return f"n_words > 0 AND ({' OR '.join(conditions)})"


RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           string_split(whole, chr(10)) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([words[first:first + 4] FOR first IN range(1, len(words) - 3)]) AS five
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           row_number() OVER (PARTITION BY doc_id, line ORDER BY place) AS copy
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts)
), judged AS (
    SELECT *, {_violates_rule_sql(PUNCTUATION)} AS punctuation, {_violates_rule_sql(NAVIGATION)} AS navigation,
           {_violates_rule_sql(BOILERPLATE)} AS boilerplate, punctuation OR navigation OR boilerplate AS removed
    FROM lines
), totals AS (
    SELECT doc_id, sum(n_words)::BIGINT AS n_words, sum(word_chars)::BIGINT AS word_chars,
           sum(len(regexp_extract_all(line, '[#*$%&|<>]')))::BIGINT AS n_symbols,
           count(*) FILTER (copy > 1 AND n_words > 0) AS n_dup_lines,
           sum(if(removed, word_chars, 0))::BIGINT AS lost_chars,
           sum(if(removed, 0, n_words)) AS words_left,
           count(*) FILTER (punctuation) AS n_punctuation_lines,
           count(*) FILTER (navigation) AS n_navigation_lines,
           count(*) FILTER (boilerplate) AS n_boilerplate_lines,
           string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed) AS cleaned
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * n_words AS base_failed,
       NOT base_failed AND 100 * lost_chars <= 40 * word_chars AND words_left >= 10 AS kept,
       lost_chars, n_punctuation_lines, n_navigation_lines, n_boilerplate_lines,
       sha256(coalesce(cleaned, '')) AS cleaned_sha256
FROM totals LEFT JOIN repeats USING (doc_id)
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), phrases AS (
    SELECT lang, unnest([all_words[first:first + width - 1]
                         FOR first IN range(1, len(all_words) - width + 2)]) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS all_words FROM pieces),
         range(1, 6) widths(width)
), counts AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a
    FROM phrases GROUP BY lang, words
), totals AS (
    SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    FROM counts WHERE len(words) >= 2 AND a >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
"""
