"""Operators that prepare text for training.

Their task code travels with each job, so executors need NumPy and PyArrow but no
installed copy of this package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
