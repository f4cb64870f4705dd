"""Operators that turn a raw text corpus into training data for language models.

They read ``doc_id`` and ``text`` and ignore other columns unless documented otherwise. Null text is
treated as empty. The rest of the library does not depend on this package.
"""
