"""Spark jobs that ingest an airport catalogue from a paginated web API through a topic into tables and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
