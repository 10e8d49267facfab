"""Operators that prepare text collections for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the job, so executors need no copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
