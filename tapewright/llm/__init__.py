"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Nothing else in the library
depends on this package.
"""
