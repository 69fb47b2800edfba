"""Operators that turn crawled text, pages and conversations into training data.

Each module is one operator on DataFrames; ``queries`` applies them to the tables of a
folder.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so Python workers need
# not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
