"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library depends on this package. See its ``README.md`` for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
