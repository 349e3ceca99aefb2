"""Corpus preparation for language-model training: filtering, deduplication and encoding.

The rest of Starcast does not depend on this package.

Document operators read only the ``doc_id`` and ``text`` columns, so additional columns may have
any name. Unless an operator documents otherwise, null text is treated as empty, text is never
truncated, rows with a null id are dropped, duplicate rows get no special handling, and empty
input produces empty output.
"""
