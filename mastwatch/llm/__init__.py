"""Operators that turn a large text corpus into training data for language models.

They take documents as a DataFrame with ``doc_id`` and ``text``, and share these conventions:

* Other columns are never read, so they cannot cause name collisions.
* The output has one row per input row; empty input produces empty output.
* Null text is treated as an empty string. Texts are never truncated.
* IDs may be null or duplicated. ``doc_id`` and ``text_hash`` form a document's composite key, and
  :func:`mastwatch.llm.rows.filter_documents` applies per-document decisions to the original rows.

Nothing else in the library depends on this package.
"""
