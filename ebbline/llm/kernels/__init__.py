"""NumPy and Arrow kernels that run inside Spark tasks, on one bounded chunk of a table at a time.

This package is pickled by value and imports nothing from the rest of the library, so executors do not need the
library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
