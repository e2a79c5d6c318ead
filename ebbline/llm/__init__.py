"""Operators that turn raw web pages and documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``; pages have ``page_id``, ``url``
and ``html``. Nothing else in the library depends on this subpackage.
"""
