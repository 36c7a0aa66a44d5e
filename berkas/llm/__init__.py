"""Operators that prepare large text corpora for training language models.

Functions that run in Python workers are shipped with their tasks by value, so executors
need the third-party packages but no installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
