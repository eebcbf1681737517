"""Operators that prepare text corpora for language models, as Spark jobs.

Each module holds one operator with a general interface; `queries` applies
them with production parameters to the tables of a folder.
"""
