"""Operators that prepare training text: language, duplicates, personal data, mixing, tokens.

Every operator takes DataFrames and column names, reads whole texts, and selects
only the columns it needs, so further columns with any names may be present.
"""
