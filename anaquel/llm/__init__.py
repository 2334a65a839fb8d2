"""Operators that turn a text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns. Null text is treated as empty, and invalid UTF-8
bytes as U+FFFD. Documents are always processed whole, in small batches, so task memory scales with
the longest document rather than the partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
