"""Build and maintain a star-schema warehouse of hospital costs and wages on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.2.0"
