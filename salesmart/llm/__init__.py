"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
