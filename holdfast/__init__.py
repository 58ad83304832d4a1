"""Holdfast: subscription churn analytics on Spark, from the revenue ledger to explainable churn scores."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
