"""Transformations that turn a raw text corpus into training data for language models.

They operate on DataFrames with ``doc_id`` and ``text`` columns and share these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Extra columns, regardless of their names, are ignored, or passed through where rows are returned.
- Ids may be null or duplicated. Results that must be joined back include a ``row_key`` join key.
- Empty input produces an empty result with the same output schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library imports this package.
"""
