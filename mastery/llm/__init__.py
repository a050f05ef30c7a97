"""Operators that prepare text corpora for training language models.

Every module holds one operator with its own interface; ``queries`` applies them to the tables in
a folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job; executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
