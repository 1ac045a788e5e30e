"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that accept an ``output_dir`` also write tables there and read their result back from those tables. If it is
omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""
