"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and a ``run_<name>(spark, data_dir)``
function that applies it to a whole input table.
"""
