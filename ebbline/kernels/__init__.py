"""Python kernels that run inside Spark tasks, one Arrow batch at a time.

They are pickled by value with the tasks that use them and import nothing from the rest of the package, so
executors need only NumPy, pandas and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
