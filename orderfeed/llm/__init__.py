"""Operators that turn raw documents into training data for language models.

See ``README.md`` in this package for details. Each operator takes and returns DataFrames, and
stores intermediate tables under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
