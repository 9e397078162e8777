"""Predefined queries over a folder of input tables (see `cardsieve.sources.tables`).

Each query takes a SparkSession and that folder, and returns a DataFrame. Queries that write data
also take an `output` path, which defaults to a new folder under `spark.checkpoint.dir`.
"""
