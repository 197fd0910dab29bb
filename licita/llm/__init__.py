"""Corpus preparation for language-model training: one module for each operation.

Every module holds a general operator over DataFrames and, below it, the job
that applies the operator to the `documents` (or `embeddings`) table of a folder.
"""
