"""Text preprocessing for language model training, from web archives to packed token sequences.

The operators take DataFrames, read only the columns they reference, and materialize intermediate tables
under ``spark.checkpoint.dir``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
