"""Executor-side kernels that process one bounded batch or block at a time.

These modules are pickled by value with the tasks that use them, so they must not import the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
