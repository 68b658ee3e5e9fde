"""Operators that prepare text corpora for training language models, and their jobs.

Every operator takes a DataFrame and column names and returns only its documented columns, so
further columns of the input, whatever their names, neither clash nor matter.  A null text counts
as empty unless an operator says otherwise.  ``jobs`` holds the ready-made runs over a data folder.
"""
