"""Operators for preparing language-model training text.

Scoring, filtering, de-duplication and mixing of document tables. Nothing
else in the library imports this package.
"""
