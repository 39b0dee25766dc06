"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer `doc_id` and a `text` column. Other columns are ignored or passed
through. Null text is treated as empty. Nothing else in cytotally depends on this package.
"""
