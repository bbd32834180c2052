"""Operators that prepare text corpora for training language models.

Each module holds one operator (DataFrame in, DataFrame out) and the thin
query that applies it to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside executor tasks: ship them by value, so
# executors need not have the package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
