"""Preparing text corpora for language-model training: filters, deduplication, mixing, packing.

Each module holds one operator over Spark DataFrames and the query that applies it to a
folder of tables. Nothing else in the library imports this package.
"""
