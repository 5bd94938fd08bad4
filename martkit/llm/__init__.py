"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``queries`` applies the operators to the
``documents``, ``embeddings`` and ``pages`` tables of a folder.
"""
