"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to a folder of corpus tables.
"""
