"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

A documents DataFrame has an integer `doc_id` column and a `text` column. Any other columns are ignored or passed
through, regardless of their names. Null text is treated as an empty string unless an operator documents otherwise,
text is never truncated, and empty input produces empty output.
"""
