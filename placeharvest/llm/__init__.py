"""Prepare harvested text as training data for language models.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless noted otherwise:

- null text is treated as empty, and long texts are never truncated;
- each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null;
- empty input produces an empty result with the usual schema;
- other columns are ignored. Added columns overwrite existing columns of the same name.
"""
