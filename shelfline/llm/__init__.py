"""Operators that prepare large text collections for training language models."""

import sys

from pyspark import cloudpickle

# Spark sends the functions of this package to its Python workers whole, so these need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
