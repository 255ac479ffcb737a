"""Spark jobs that measure how activity in online communities changes around a release date."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's few UDFs by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
