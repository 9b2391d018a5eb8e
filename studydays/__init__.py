"""Daily summaries of longitudinal study data, computed on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few functions that run in Python workers by value, so executors need only
# PySpark and PyArrow, not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
