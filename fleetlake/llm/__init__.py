"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with their code, so the
# workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
