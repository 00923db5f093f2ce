"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (an integer id
column and a text column) and the query that applies it to a folder of tables.
"""
