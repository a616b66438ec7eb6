"""Preparation of text corpora for language-model training.

Each module holds one operator: it takes DataFrames and returns DataFrames,
and its module docstring states what happens to nulls, empty texts, ties and
repeated rows.  Nothing outside this subpackage imports it.
"""
