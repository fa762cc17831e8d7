"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
