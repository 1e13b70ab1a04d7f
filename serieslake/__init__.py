"""A data lake for economic time series, built on Apache Spark.

Raw snapshots land in *bronze*, are cleaned into one observation per series and day in *silver*,
and are aggregated by month in *gold*. See the README for an overview of the packages.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
