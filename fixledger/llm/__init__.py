"""Prepare text corpora for language model training: extract, score, deduplicate, search and tokenize.

Nothing else in the library depends on this package. Unless documented otherwise, each operator returns
one row per input row and adds its output columns to the input columns, overwriting any with the same
name. Empty input produces empty output.
"""
