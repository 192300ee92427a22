"""Operators that turn a text corpus into training data for language models.

Nothing else in filequay imports this package. Its task code is pickled by value and shipped with
each job, so executors need numpy, pyarrow and the other packages of the ``llm`` extra, but not
filequay itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
