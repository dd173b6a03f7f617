"""DuckDB SQL equivalents of the term queries."""

from quadlake.plans.responses_sql import FIRST_USABLE_RESPONSE, ENVELOPE_ROWS

TERM_ROWS = f"""
WITH answers AS (SELECT run_date, {FIRST_USABLE_RESPONSE} FROM term_responses GROUP BY run_date)
SELECT run_date, row_no::INT AS row_no,
    if(json_exists(term, 'ACAD_CAREER'), term->>'ACAD_CAREER', '') AS acad_career,
    if(json_exists(term, 'STRM'), term->>'STRM', '') AS strm,
    term->>'DESCR' AS descr,
    term->>'TERM_BEGIN_DT' AS term_begin_dt,
    term->>'TERM_END_DT' AS term_end_dt,
    term->>'CURRENT_IND' AS current_ind,
    term->>'CUR_FUTURE_TERM' AS cur_future_term,
    term->>'FUTURE_TERM_1' AS future_term_1,
    term->>'PAST_TERM_1' AS past_term_1,
    term->>'OLD_TERM' AS old_term,
    term->>'ACAD_YEAR' AS acad_year,
    try_cast(regexp_extract(term->>'attr:rownumber', '^ *[+-]?[0-9]+ *$') AS INT) AS rownumber
FROM answers, unnest({ENVELOPE_ROWS}) WITH ORDINALITY AS listed(term, row_no)
"""

TERM_VIOLATIONS = f"""
WITH terms AS ({TERM_ROWS}),
cells AS (
    FROM (SELECT * REPLACE (rownumber::VARCHAR AS rownumber) FROM terms)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date, row_no))))),
widths(column_name, width) AS (
    VALUES ('acad_career', 4), ('strm', 4), ('descr', 20), ('term_begin_dt', 8),
        ('term_end_dt', 8), ('current_ind', 1), ('cur_future_term', 1), ('future_term_1', 4),
        ('past_term_1', 4), ('old_term', 5), ('acad_year', 4))
SELECT run_date, row_no, 'not_null' AS violation, column_name FROM cells
WHERE cell IS NULL AND column_name IN ('acad_career', 'strm', 'rownumber')
UNION ALL
SELECT run_date, row_no, 'too_long', column_name FROM cells JOIN widths USING (column_name)
WHERE length(cell) > width
UNION ALL
SELECT run_date, row_no, 'duplicate_key', 'key' FROM terms
WHERE acad_career IS NOT NULL AND strm IS NOT NULL AND rownumber IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY run_date, acad_career, strm, rownumber) > 1
"""

ACTIVE_PERIODS = f"""
WITH keyed AS (
    SELECT *, descr ILIKE '%summer%' AS summer,
        descr || term_begin_dt || term_end_dt || current_ind || cur_future_term || future_term_1
            || past_term_1 || old_term || acad_year IS NOT NULL AS complete,
        rownumber::BIGINT - min(rownumber) FILTER (current_ind = 'Y')
            OVER (PARTITION BY run_date, acad_career) AS anchor_offset
    FROM ({TERM_ROWS})
    WHERE acad_career IS NOT NULL AND strm IS NOT NULL AND rownumber IS NOT NULL),
near AS (
    FROM keyed WHERE abs(anchor_offset) <= 2 AND (anchor_offset != 0 OR current_ind = 'Y')
    QUALIFY row_no = min(row_no) OVER (PARTITION BY run_date, acad_career, anchor_offset)),
chosen AS (
    FROM near WINDOW career AS (PARTITION BY run_date, acad_career)
    QUALIFY anchor_offset = 0 OR complete AND anchor_offset IN (-1, 1, CASE
        WHEN bool_or(anchor_offset = 0 AND summer IS NOT FALSE) OVER career THEN NULL
        WHEN bool_or(anchor_offset = -1 AND complete AND summer) OVER career THEN -2
        WHEN bool_or(anchor_offset = 1) OVER career THEN 2 END))
SELECT run_date, row_no, acad_career, strm, descr, rownumber, anchor_offset
FROM keyed SEMI JOIN chosen USING (run_date, acad_career, strm)
"""

PUBLISHED_TERM_SLICES = f"""
WITH publishable AS (
    FROM ({ACTIVE_PERIODS}) ANTI JOIN ({TERM_VIOLATIONS}) USING (run_date)
    WINDOW career AS (PARTITION BY run_date, acad_career)
    QUALIFY count(*) OVER career = count(DISTINCT strm) OVER career)
SELECT 'active_terms' AS service, acad_career, strm, descr, rownumber, run_date AS published_on
FROM publishable QUALIFY run_date = max(run_date) OVER (PARTITION BY acad_career)
"""
