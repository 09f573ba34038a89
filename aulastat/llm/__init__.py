"""Prepare a text corpus for language model training: extraction, filtering, scoring and packing.

Nothing else in the library depends on this package. Its functions are pickled by value, so
executors need the third-party dependencies but do not need aulastat installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
