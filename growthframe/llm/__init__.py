"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and the job that
applies it to a folder of corpus tables (``documents``, ``labels``, ``pages``).
Nothing else in the library imports this package.
"""
import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
