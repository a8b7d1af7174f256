"""Operators that turn raw text into training data for language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own parameters, and a job ``(spark, data_dir) -> DataFrame`` that applies
it to a whole table.
"""
