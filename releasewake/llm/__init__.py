"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators that add columns overwrite input
columns with the same names and pass all others through. Operators that produce new rows ignore
columns they do not reference. Empty input always produces empty output.
"""
