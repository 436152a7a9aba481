"""Operators that prepare text corpora for LLM training. The rest of the library does not import this package."""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
