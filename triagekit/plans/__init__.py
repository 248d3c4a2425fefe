"""Predefined queries. Each takes a SparkSession and a directory of support desk tables, and returns a DataFrame.

A query that runs a job assigns it a new output path in the shared directory and returns the job's output.
"""
