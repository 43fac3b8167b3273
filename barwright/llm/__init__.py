"""Text corpus preprocessing for language model training.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. They all handle edge
cases as follows, and each documents any additional rules:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null ``doc_id`` are dropped, since no result could reference them.
- Rows with the same ``doc_id`` are treated as duplicates of one document.
- Other columns are read only when the caller specifies them, so they may be null and have any name.
- Empty input produces an empty result with the usual schema.
"""
