"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. An operator that adds a column overwrites
any existing column of that name and passes all others through. The rest of the library does not
depend on this package.
"""
