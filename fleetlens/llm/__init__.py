"""Operators that turn raw web text into training data for language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. Functions that run inside Python tasks are pickled with the
job, so executors need numpy, pyarrow and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
