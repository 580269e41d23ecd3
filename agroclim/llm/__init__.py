"""Operators that prepare text, URLs and embeddings for training language models.

Every module holds one operator with a general interface and, at its end, a job
``(spark, folder)`` that applies the operator to a whole table of the folder.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
