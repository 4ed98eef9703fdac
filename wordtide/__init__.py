"""wordtide: word statistics and running medians over large tables and streams of text.

Every operator is a function from DataFrame to DataFrame; the caller owns the
SparkSession. See README.md for the list of jobs.

The functions that run on executors (the running-median walk, the P-square
estimator, the streaming state functions) are sent with their code, so
executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
