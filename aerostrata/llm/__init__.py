"""Training corpus preparation: filtering, deduplication, scanning, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and read no other
columns unless documented. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
