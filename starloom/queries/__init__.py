"""Prebuilt jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The input directory is never modified. A job that writes tables uses its own temporary warehouse and
reads its result back from there; ``starloom.plans`` has the same jobs for a persistent warehouse.
"""
