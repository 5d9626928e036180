"""Path, scratch storage and idempotent write utilities used by sources, sinks and operators."""
