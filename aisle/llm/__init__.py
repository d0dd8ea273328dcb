"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and one query function
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
