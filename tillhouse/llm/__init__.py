"""Text preparation for language-model training: filtering, deduplication, formatting and packing.

Spark handles partitioning, shuffles and joins; within a task, NumPy and Arrow process one batch
of texts at a time. Task functions are pickled by value, so executors need only the third-party
libraries and not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
