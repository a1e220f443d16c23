"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and token output.

Nothing else in the library depends on this package. Its operators select their input columns explicitly and
define their own output columns, so extra input columns have no effect and cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
