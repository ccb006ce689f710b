"""Operators that prepare web text for training language models.

Each module holds one operator as a function from DataFrames to DataFrames;
:mod:`queries` applies them to the tables of a folder.
"""
