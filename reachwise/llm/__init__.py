"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables; ``tables``, ``words`` and ``tokens`` are shared helpers.
"""
