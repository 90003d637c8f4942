"""Statistical and machine learning models of returns and events.

Spark partitions and aggregates the data. NumPy only processes a single ticker's or subsector's time series, whose
length is bounded by the calendar, or a fixed-size block.
"""

import sys

from pyspark import cloudpickle

# The NumPy helpers are the only Python code that executors run. Pickle them by value so the package does not have to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
