"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface, and a thin query over the
``documents`` (or ``embeddings``) table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are shipped by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
