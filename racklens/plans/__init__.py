"""Predefined jobs. Each takes `(spark, data_dir)`, reads from `data_dir` and returns a DataFrame.

Jobs that write take the output path as a keyword argument. If it is omitted, they write to a new
directory under `spark.checkpoint.dir` and log the path. `python -m racklens` runs any job by name.
"""
