"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and
the job that applies it to a table of a data folder.
"""
