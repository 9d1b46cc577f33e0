"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or pages): it takes
DataFrames and returns a DataFrame.  ``queries`` applies every operator to the
tables of one folder with its production parameters.
"""
