"""The array work that runs inside tasks, on Arrow batches.

These modules import nothing from the rest of the library and travel to the workers by value, so
executors need numpy, pyarrow, tokenizers and xxhash, but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
