"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Documents have ``doc_id`` and ``text`` columns. Other columns pass through unchanged, unless an operator adds a
column of the same name, which overwrites the input column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
