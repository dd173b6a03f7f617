"""Sources and sinks: landing tables, API responses, NDJSON, remote calls and databases."""
