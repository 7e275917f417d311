"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames with a document id and a text
column.  ``queries`` applies them to the tables of a folder.
"""
