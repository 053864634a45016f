"""Operators that prepare text, chat and embedding corpora for model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with their code, so that a
# cluster needs no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
