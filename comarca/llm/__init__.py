"""Preparation of text corpora for training language models.

Every operator takes a DataFrame and returns a DataFrame; ``jobs`` applies each
of them to the tables of a folder with its production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
