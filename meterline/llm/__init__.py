"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is allowed and sorts last. Rows are identified by the combination of ID and text.
- Reports have one row per input row, so duplicate input rows produce identical report rows.
- Reports contain only their own columns. Operators that return documents preserve all input columns,
  regardless of their names.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""
