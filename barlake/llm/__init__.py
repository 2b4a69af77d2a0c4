"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Operators named ``with_...`` add
columns, overwriting any with the same names; all other columns pass through unchanged.
Operators evaluate their input more than once, so it must be deterministic.
"""
