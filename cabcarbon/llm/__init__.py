"""Text corpus preprocessing for LLMs: filtering, deduplication, mixing and tokenization.

Operators take documents with an integer ``doc_id`` and a ``text`` column; some also read ``lang``
and ``source``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
