"""Column expressions for parsing and formatting the text formats the office uses.

They use only built-in Spark functions and never raise: text that does not fully match
the expected format yields null.
"""
