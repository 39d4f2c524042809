"""Ready-made jobs, one module per business domain.

Every job has two layers: a transform from input DataFrames to the result
DataFrame, and a function ``(spark, base_dir)`` that reads the raw tables of
a folder and applies it.  Where a result can be stated in SQL, the module
also holds that statement (DuckDB dialect, tables as views under their own
names) as an independent check of the Spark plan.
"""
