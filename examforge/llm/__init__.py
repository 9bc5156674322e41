"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame. Rows are identified by
``doc_id`` and read from ``text``; other columns are ignored unless a docstring says
otherwise, so extra columns never clash with the columns an operator adds.
"""
