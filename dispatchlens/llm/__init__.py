"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them with production parameters to the corpus tables.
"""
