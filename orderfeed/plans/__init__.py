"""Entry points that run each job against a directory of Parquet extracts.

A plan is a function ``(spark, data_dir) -> DataFrame``; ``orderfeed.sources.extracts`` lists the
directory's contents. Plans never write to that directory: any tables, topics and checkpoints they
need go to a new scratch directory. The ``*_SQL`` constant next to a plan is the equivalent DuckDB
query, and the tests compare the two results.
"""
