"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface, and a job
``(spark, data_dir) -> DataFrame`` that applies it to the tables of a folder.
Nothing outside this package depends on it.
"""
