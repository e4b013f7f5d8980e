"""Load, clean, store and analyse IoT temperature readings with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few helpers that run inside Python tasks by value, so that
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
