"""Batch jobs. Each takes a SparkSession and the input data directory and returns its result."""
