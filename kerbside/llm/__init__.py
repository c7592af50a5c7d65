"""Preparation of text corpora for language-model training.

Each module holds one operator that takes a DataFrame and column names, and a ``run_*``
function of (spark, tables_dir) that applies it to a whole stored table. Nothing else in the
library depends on this package.
"""
