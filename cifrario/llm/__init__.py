"""Operators that turn a text corpus into training data for language models.

They take DataFrames with an integer `doc_id` and a string `text`; extra columns do not affect them.
"""

from cifrario.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
