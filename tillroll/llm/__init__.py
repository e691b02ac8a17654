"""Operators that prepare a text corpus for training a language model.

The text operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they return one row per input row, with the input columns plus their result columns.
All operators follow these conventions:

* Null text is treated as an empty string. Invalid UTF-8 is decoded with replacement characters.
* A result column overwrites any input column with the same name.
* Rows with a null or duplicate ``doc_id`` are treated as regular documents. Where order matters,
  rows are sorted by ``doc_id`` (nulls last) and then by text. Among identical rows, exactly one
  is treated as the first.
* Empty input produces empty output.

Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor recomputes at
most the current step. Words, windows and passages are compared by 64-bit fingerprints.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
