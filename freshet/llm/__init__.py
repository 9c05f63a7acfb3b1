"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text`. All operators treat null text as empty,
process text of any length without truncation, and return an empty result for empty input. Added
columns overwrite existing columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
