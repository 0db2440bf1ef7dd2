"""Operators that prepare text corpora and embeddings for language-model training.

Functions that run in Python workers are shipped with their code, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
