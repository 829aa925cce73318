"""Training data preparation for language models: cleaning, scoring, searching and packing.

Documents are rows with an integer `doc_id` and a `text`. Operators select only the columns they
need, so extra columns never cause name collisions, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
