"""Operators that prepare text, pages and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so that the
# package need only be installed where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
