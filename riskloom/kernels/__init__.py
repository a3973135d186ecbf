"""The NumPy arithmetic that runs inside tasks, on one Arrow batch or block at a time.

These modules travel with the tasks that use them, so executors need NumPy and PyArrow but not this
package. They must therefore import nothing else from it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
