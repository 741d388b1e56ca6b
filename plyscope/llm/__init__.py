"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follows these conventions:

- Null text is treated as empty. Text is never truncated, and invalid UTF-8 is decoded as U+FFFD.
- A *report* returns ``doc_id`` plus its own output columns, with one row per input row. Duplicate rows and null
  ``doc_id`` values are preserved. Other input columns are ignored, regardless of their names.
- A *filter* returns rows with exactly the input columns, regardless of their names.
- An empty input produces an empty result.

Nothing else in the library depends on this package.
"""
