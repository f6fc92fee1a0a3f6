"""Operators that turn raw documents and pages into language-model training data.

Each module holds one operator with a general interface on DataFrames and a
``*_from_tables(spark, tables_dir)`` function that applies it to a folder of
tables.
"""
