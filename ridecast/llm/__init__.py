"""Text corpus preparation for language model training: scoring, filtering, mixing and encoding.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
texts are never truncated. Operators that add columns overwrite input columns with the same names;
all other operators ignore columns they do not reference.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
