"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with the columns ``doc_id`` and ``text``. Nothing else in the library imports
this package, so it can be left out of a deployment. See this package's ``README.md`` for usage.
"""
