"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents; ``queries`` applies
them to the tables of a folder.  Functions that run in Python workers travel by
value, so workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
