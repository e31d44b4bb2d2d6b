"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames or columns, and
a thin job that applies it to a whole table of a data folder.  Helpers that run inside
Python workers are shipped with each task, so executors need not have this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
