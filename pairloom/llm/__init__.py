"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator reads only the specified columns, so other columns may
have any name. Null text is treated as an empty string, and empty input produces an empty result.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
