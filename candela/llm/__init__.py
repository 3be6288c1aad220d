"""Operators that prepare text corpora for training language models.

Each module holds one operator on a DataFrame of documents (``doc_id``, ``text``, ...) and a
``(spark, data_dir)`` function that applies it to a folder of tables. Extra columns and rows with
null or empty texts are accepted everywhere.
"""
