"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and processes
each text in full. These rules apply to all operators; see their docstrings for specific cases.

- Extra columns are ignored, regardless of their names.
- Rows with a null ``doc_id`` cannot be referenced, so they are excluded from the results.
- Null text is treated as an empty string.
- Duplicate rows are allowed, but each ``doc_id`` must map to a single text.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
