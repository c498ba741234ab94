"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame interface and one job of the
form ``job(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
Nothing else in the library depends on this subpackage.
"""
