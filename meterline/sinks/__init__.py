"""Idempotent job sinks: retrying a delivery after a failure writes no duplicates."""
