"""Operators that prepare text for training language models: filter, deduplicate, scrub, mix and tokenize.

They take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pandas and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
