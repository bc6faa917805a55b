"""Operators that prepare a text corpus for training a language model. Nothing else in barsmith depends on them.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and follows these conventions:

* Null text is treated as an empty string, text is never truncated, and empty input produces empty output.
* Row-wise operators return one output row per input row, regardless of ``doc_id``.
* Operators that compare documents first apply ``documents.deduplicate_by_doc_id``, which drops rows with a null
  ``doc_id`` and keeps one row per ID. Ties between documents are broken by the smallest ``doc_id``.
* Operators that add columns overwrite existing columns of the same name and pass all others through unchanged.
"""
