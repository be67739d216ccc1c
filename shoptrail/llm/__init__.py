"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

* A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Both may contain nulls or duplicates.
* An operator returns one row per input row, with all input columns plus its output columns. Output columns
  overwrite input columns of the same name; no other names are reserved. Several operators materialize their
  input, so select only the columns you need beforehand.
* Intermediate tables are written to ``spark.checkpoint.dir``, so jobs can recover from executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
