"""Structured Streaming versions of the bronze, silver, gold and alerting jobs."""
