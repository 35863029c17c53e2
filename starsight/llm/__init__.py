"""Preparing text corpora for language-model training: filtering, deduplication, tokenizing, packing.

Every operator is a function from DataFrames to a DataFrame. Nothing else in the
library imports this subpackage.
"""
