"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, an operator reads only the ``doc_id`` and ``text`` columns, treats null
text as an empty string and returns no rows for empty input. Nothing else in the library depends on
this package.
"""
