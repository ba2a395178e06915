"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator over a DataFrame of documents, pages or
conversations. ``queries`` applies the operators to a folder of tables. Nothing
outside this subpackage imports it.
"""
