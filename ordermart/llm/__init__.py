"""Operators that prepare text corpora for training language models.

Each module is one operator from DataFrames to a DataFrame;
:mod:`ordermart.llm.queries` applies them to the tables of a folder.
"""
