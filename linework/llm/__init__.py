"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a query function
taking ``(spark, data_dir)`` that applies it to a whole table.
"""
