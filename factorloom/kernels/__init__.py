"""The dense arithmetic that tasks apply to their Arrow batches.

These modules travel with the tasks that use them, so executors need NumPy and PyArrow but no copy
of this library. For the same reason they import nothing from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
