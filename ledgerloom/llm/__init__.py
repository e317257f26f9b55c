"""Preparation of text corpora for language-model training.

Operators take DataFrames and parameters and return DataFrames; ``jobs`` applies them to
the tables of one folder with production parameters.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
