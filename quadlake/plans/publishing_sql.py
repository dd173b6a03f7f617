"""DuckDB SQL equivalents of the policy queries."""

REGISTERED_POLICIES = """
SELECT entity, service, last(paths ORDER BY registered_at, registration_id) AS paths,
    max(registered_at) AS registered_at, count(*) AS revisions
FROM service_policies
WHERE service != 'full' AND (len(paths) = 0 OR trim(array_to_string(paths, ''), '/') != '')
GROUP BY entity, service
"""

EFFECTIVE_PATHS = f"""
WITH named AS (
    SELECT DISTINCT entity, service, '/' || ltrim(unnest(paths), '/') AS path
    FROM ({REGISTERED_POLICIES}))
SELECT *, (len(string_split(path, '/')) - 1)::INT AS depth FROM named
WHERE path != '/' AND NOT EXISTS (
    FROM named AS longer
    WHERE longer.entity = named.entity AND longer.service = named.service
      AND starts_with(longer.path, named.path || '/'))
"""
