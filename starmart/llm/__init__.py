"""Text preprocessing for language model training: extraction, filtering, deduplication and mixing.

Operators take documents as a DataFrame with ``doc_id`` (bigint) and ``text``. Operators that add columns preserve all
rows and overwrite existing columns of the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
