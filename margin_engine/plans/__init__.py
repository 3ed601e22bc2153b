"""Jobs that compose the operators into finished tables.

Each job exists in two forms: a function of DataFrames, and a runner of
``(spark, data_dir)`` that reads the raw tables from ``data_dir`` with their
declared schemas and returns the result as a lazy DataFrame.
"""
