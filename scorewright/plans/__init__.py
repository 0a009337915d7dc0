"""Runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``. If it is omitted, they write to a new directory
under the cluster's shared directory.
"""
