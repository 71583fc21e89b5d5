"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames with its own
parameters, and, below it, the ready-made query over a data folder.

Functions that run inside Python workers are pickled by value, so executors
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
