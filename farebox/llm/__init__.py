"""Preparing text for language-model training: filters, near-duplicates, tokens, archives and shards.

Each module holds one operator over DataFrames plus the report job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole input table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, so the
# package needs to be installed only where the driver runs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
