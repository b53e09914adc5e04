"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of name. The
``drop_*`` and ``keep_*`` operators filter rows and preserve all columns. Null text is treated as empty, texts
are always processed in full, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
