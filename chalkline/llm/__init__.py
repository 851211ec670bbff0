"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

This subpackage uses the library's shared helpers, but nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
