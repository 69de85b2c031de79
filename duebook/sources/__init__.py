"""Readers and writers for feed files, input tables, stored tables and relational databases."""

import sys

from pyspark import cloudpickle

# All Python functions that run on executors are in this package. Pickle them by value so
# executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
