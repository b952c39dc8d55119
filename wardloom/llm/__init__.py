"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. They all process text
of any length without truncation, treat null text as empty, and return an empty result for empty input. An operator
that adds columns overwrites input columns with the same names; other extra columns do not affect it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
