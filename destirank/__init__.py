"""Predict, rank and report the first destinations of new users, on Spark."""

import sys

from pyspark import cloudpickle

# Serialize helpers with the tasks that call them, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
