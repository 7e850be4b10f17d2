"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint ``doc_id``, a ``text`` and, where required,
``lang`` and ``source`` columns. Unless an operator documents otherwise:

- A word is a run of characters other than space and the control characters U+0009 to U+000D.
- Null text is treated as empty, and remains null when text is returned.
- Every row is a document, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result.
- Additional columns, regardless of name, are passed through unchanged by operators that return
  documents, and ignored by those that return a report.
- Each text is processed in full, regardless of length, and must fit in a single task's memory.

Nothing outside this subpackage imports it. See ``README.md`` in this directory for a guide.
"""
