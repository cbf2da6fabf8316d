"""Operators that prepare training data for language models: filtering, deduplication, scoring and encoding.

Spark partitions and shuffles the data; within a task, texts are processed in size-bounded slices with numpy
and Arrow. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
