"""Runnable jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs are grouped into one package per subject. Each package has a ``jobs`` module and reference SQL
queries that the tests compare job results against. Jobs that write output take an ``output_dir``,
which defaults to a temporary directory that is deleted when the application ends.
"""
