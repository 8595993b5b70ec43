"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` and ``text``, and read no other columns unless documented.
Operators that annotate documents return ``doc_id`` and their own output columns, one row per input row.
Operators that filter or rewrite documents preserve the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
