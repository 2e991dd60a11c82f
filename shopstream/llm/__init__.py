"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with a general interface over DataFrames and the
job that applies it to a folder of tables. Functions that run inside tasks are
shipped by value, so executors need no install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
