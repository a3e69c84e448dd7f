"""Prepare a text corpus for language-model training: filtering, deduplication, privacy, mixing and encoding.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. The rest of the library does not
depend on this package.
"""
