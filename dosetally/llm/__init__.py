"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text
is treated as empty, each input row produces one output row, other columns pass through unchanged, result columns
overwrite input columns of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
