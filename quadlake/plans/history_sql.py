"""DuckDB SQL equivalents of the history queries that do not parse documents."""

LATEST_VERSIONS = """
SELECT person_id, version_id, person_data, inserted_at AS modified_at,
    count(*) OVER (PARTITION BY person_id) AS versions
FROM person_history
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY inserted_at DESC, version_id DESC) = 1
"""

VALIDITY_INTERVALS = """
SELECT version_id, person_id, row_number() OVER person AS version_no, inserted_at AS valid_from,
    lead(inserted_at) OVER person AS valid_to, valid_to IS NULL AS is_current
FROM person_history WINDOW person AS (PARTITION BY person_id ORDER BY inserted_at, version_id)
"""

QUARTERLY_SNAPSHOTS = """
WITH cuts AS (
    SELECT unnest(generate_series(
        date_trunc('quarter', min(inserted_at)), max(inserted_at), INTERVAL 3 MONTH)) AS cut
    FROM person_history)
SELECT cut::DATE AS as_of, person_id, version_id, person_data, inserted_at AS modified_at
FROM cuts JOIN person_history ON inserted_at <= cut
WINDOW person AS (PARTITION BY cut, person_id ORDER BY inserted_at DESC, version_id DESC)
QUALIFY row_number() OVER person = 1
"""
