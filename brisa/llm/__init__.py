"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, pack and shard.

The operators take documents with ``doc_id`` and ``text`` columns, and some also need ``source``. Unless an
operator documents otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Null ids sort last. Rows with the same id but different text are distinct documents, ordered by a
  hash of the text. Rows with the same id and text are duplicates and get the same result.
* Empty input produces empty output.
* Extra columns never affect the result. An input column with the same name as an output column is overwritten.
"""

from brisa.runtime import register_module_by_value

register_module_by_value(__name__)
