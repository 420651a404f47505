"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Unless documented otherwise, operators read only
`doc_id` and `text`, so extra input columns cannot cause name collisions. Null text is treated as
an empty string.
"""
