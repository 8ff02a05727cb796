"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, mix, shard and export.

The operators take a table of documents with an integer ``doc_id`` and a ``text``. Unless a docstring says otherwise:

* null text is treated as an empty string, and texts are never truncated;
* every row is a separate document, even if its id is null or the row is a duplicate;
* other columns pass through, except that an added column replaces one of the same name;
* empty input produces an empty result with the full schema.
"""
