"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its code is pickled by value, so executors
need NumPy and PyArrow (and ``tokenizers`` for packing) but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
