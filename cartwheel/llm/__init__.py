"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and
the thin query of `(spark, data_dir)` that applies it to a folder of tables.
"""
