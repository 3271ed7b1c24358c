"""Operators that turn crawled pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
