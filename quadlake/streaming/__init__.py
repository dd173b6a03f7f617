"""Structured Streaming equivalents of the daily batch jobs."""
