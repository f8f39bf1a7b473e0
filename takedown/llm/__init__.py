"""Operators for preparing language-model training data on Spark.

Each module holds one operator that takes and returns DataFrames;
``takedown.llm.jobs`` applies each of them to a folder of stored tables.
Functions that run on executors travel with their tasks, so the workers need
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
