"""Prepare a text corpus for training language models: filter, deduplicate, redact and pack it.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Those that
add columns preserve all others, and overwrite any existing column with the same name as an output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
