"""Operators that turn a corpus into training data for language models.

Text operators take a DataFrame with `doc_id` and `text`; vector operators take one with `vec_id` and
`embedding`. Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Operators
that add columns overwrite existing columns of the same name; the others ignore any extra columns.

Spark handles partitioning, joins and shuffles; each task processes Arrow batches with NumPy.
Nothing else in ordermart imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
