"""Plans: the warehouse's models and jobs, each a function of DataFrames.

Every module also offers ``*_from_tables(spark, tables_dir, ...)`` entry points
that read the raw tables from a folder and return the finished DataFrame.
"""
