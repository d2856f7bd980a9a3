"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and sharding.

Operators take and return DataFrames. Unless documented otherwise, an operator preserves all input
rows and columns and appends its output columns, overwriting any input columns of the same name.
``queries`` applies each operator to the corpus tables in a data directory.
"""

import sys

from pyspark import cloudpickle

from panelwright import errors

# Pickle this package by value so that it ships with each job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
