"""Prepare training data for language models: extract, filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this package. Operators that add columns to their input
preserve all rows and other columns, and overwrite any column named like an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
