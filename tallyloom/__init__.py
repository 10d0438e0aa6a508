"""Count, group and join text logs and key-value data with Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so this package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
