"""Text preparation for language-model training: cleaning, deduplication, mixing and sharding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
