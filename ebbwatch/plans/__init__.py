"""Predefined jobs.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that
write results also take `output_dir`, which defaults to a new directory in shared storage.
"""
