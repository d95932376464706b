"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames with the columns it names; extra
columns of the input never clash with its own. ``jobs.py`` applies them to a
folder of tables.
"""
