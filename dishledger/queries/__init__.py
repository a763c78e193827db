"""Predefined queries. Each takes a SparkSession and the landing directory, and returns a DataFrame.

Queries that need persisted tables build them in a temporary warehouse under `spark.checkpoint.dir`, which
lasts until the application ends. For a persistent warehouse, use `dishledger.warehouse.load` instead.
"""
