"""Warehouse and analyse emotion-scored parliamentary speeches with PySpark."""

import sys

from pyspark import cloudpickle

# Serialize the few functions that run in Python workers by value, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
