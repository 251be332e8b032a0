"""Spark jobs that turn CAN bus (J1939) logger files into tables for machine analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle UDF helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
