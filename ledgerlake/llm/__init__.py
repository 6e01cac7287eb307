"""Preparing text corpora for training language models: each module holds one operator.

Operators take DataFrames and return DataFrames. A document table needs the columns
``doc_id`` and ``text``; other columns are ignored. Unless a module says otherwise, a
null text counts as an empty one, rows with a null ``doc_id`` are left out (they could
not be named in a result), and rows repeating a ``doc_id`` must repeat its text.
"""
