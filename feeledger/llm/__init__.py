"""Prepare a text corpus for training: filtering, deduplication, decontamination, sharding and packing.

Operators take and return DataFrames. Unless documented otherwise, documents have the columns `doc_id`
(an integer) and `text`, null text is treated as empty, other columns are passed through, and an
output column replaces any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
