"""Operators that prepare large text collections for training language models.

Nothing else in the library imports this package. Each module holds one operator that takes and
returns DataFrames; `queries` applies them to a folder of tables.
"""
