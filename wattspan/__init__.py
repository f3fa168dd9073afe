"""Cleaning, profiling, segmentation and load forecasting for fleets of meters, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
