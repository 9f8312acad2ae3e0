"""Operators that prepare language model training data from a raw text corpus.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and handle edge
cases consistently:

* Null text is treated as empty, and long text is never truncated.
* Rows with a null ``doc_id`` are processed normally and sort last.
* Rows with the same ``doc_id`` but different text are distinct documents, ordered by text hash.
  Rows that match on both are duplicates; each operator documents how it handles them.
* Other columns are ignored regardless of their names. Filters pass them through unchanged.
* Empty input produces empty output.
"""
