"""Keep a partitioned order table up to date from a stream of JSON order events using PySpark."""
