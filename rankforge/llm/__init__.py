"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames; :mod:`queries` applies
them to the tables ``documents``, ``pages``, ``benchmark`` and
``conversations`` with production parameters. Nothing else in the library
depends on this package.
"""
