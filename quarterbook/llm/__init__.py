"""Operators that prepare a text corpus for training language models.

Each operator's module documents its algorithm and edge cases. ``queries`` applies the operators to
the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
