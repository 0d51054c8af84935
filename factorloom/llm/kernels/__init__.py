"""Executor-side kernels that process Arrow batches of texts and vectors.

These modules are pickled by value with the tasks that use them, so they must not import anything
from the library except other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
