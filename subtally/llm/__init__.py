"""Prepare a text corpus for training: filtering, deduplication, scoring, tokenization, archiving and search.

The operators take DataFrames and read only their documented columns. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as numpy but not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
