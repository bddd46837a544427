"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and batch it.

The operators take DataFrames, and `queries` applies each one to the tables in a directory.
Documents have a `text` column and, where an operator needs to identify them, an integer `doc_id`.
Operators that add columns overwrite any existing column of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
