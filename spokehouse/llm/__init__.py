"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, each function reads the ``doc_id`` and ``text`` columns, treats null
text as an empty string, and returns an empty result for empty input. Added columns overwrite input
columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
