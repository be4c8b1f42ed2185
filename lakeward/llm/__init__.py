"""Operators that turn raw text tables into training data.

Each module holds one operator with a general interface; ``queries`` applies them to the tables
``documents``, ``pages``, ``embeddings`` and ``benchmark``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
