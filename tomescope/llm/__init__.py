"""Corpus preprocessing for language model training: filtering, deduplication, redaction and tokenisation.

Operators take a DataFrame with the columns `doc_id` (long) and `text` (string). Both are nullable, and neither
needs to be unique. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
