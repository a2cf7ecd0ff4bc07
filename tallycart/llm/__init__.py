"""Prepare a text corpus for language model training: filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
