"""Operators that turn raw text into training data: extraction, filtering, deduplication, mixing and formatting.

Each takes DataFrames and returns a DataFrame. Operators that annotate rows preserve the input columns, except that
an output column overwrites one with the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
