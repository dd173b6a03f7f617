"""The daily jobs that keep a lake up to date."""
