"""Text corpus preparation for language model training: filtering, deduplication, decontamination and mixing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
