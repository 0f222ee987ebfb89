"""Operators that prepare web text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, the
plain helpers its tasks run, and the column contract in its docstring.
``queries`` applies them to a folder of stored tables.
"""
