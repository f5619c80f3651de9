"""Spark jobs for exchange trades, article dumps and packed integer files.

functions   column expressions
operators   DataFrame transformations
models      fitted models
sources     file formats and stored tables
jobs        batch entry points that read and write storage
streaming   jobs that incrementally update stored tables as input arrives
plans       built-in queries over a folder of the standard tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks, and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
