"""Operators for preparing text corpora: deduplication, filtering, mixing, encoding, search.

Functions of this package that run on executors are sent along with their tasks, so executors
need the libraries they use (NumPy, PyArrow and so on) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
