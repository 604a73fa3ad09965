"""Text corpus preparation for language-model training: filtering, deduplication, formatting, tokenisation and packing.

Documents are rows with an integer ``doc_id`` and a string ``text``. Nothing else in the library depends on this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
