"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row: duplicates are preserved and empty input gives empty
  output.
* Other input columns never affect the result. When they are passed through, a result column
  overwrites any input column of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
