"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Spark partitions and
shuffles the data; within a task, NumPy and Arrow process batches of a few megabytes. Nothing else
in the library depends on this package.
"""
