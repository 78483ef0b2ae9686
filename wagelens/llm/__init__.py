"""Operators that turn a raw text corpus into training data for language models.

They use the library's shared utilities, and nothing else in the library depends on them.
"""

from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)
