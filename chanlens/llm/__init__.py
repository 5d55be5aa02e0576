"""Preparation of training data: filtering, deduplication, masking, packing and search.

Each module holds one operator on Spark DataFrames; ``queries`` holds the jobs over a
folder of tables.  Functions that run inside tasks are shipped by value, so executors need
no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
