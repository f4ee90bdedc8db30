"""Every job and report as a function of a SparkSession and a directory of Parquet input tables.

The input directory is never modified. Jobs that write use a fresh directory under
``spark.checkpoint.dir``, so they act as dry runs; ``hirelake.plans`` runs the same jobs against a
persistent store.
"""
