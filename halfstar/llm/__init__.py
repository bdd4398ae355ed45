"""Operators that turn a crawl into training data for a language model.

Documents have an integer ``doc_id`` and a ``text``. Both may be null or duplicated, and each operator documents how
it handles those cases. Operators read only their documented columns, so extra columns may have any name.
"""
