"""Text corpus and embedding preparation for language model training.

Task code is pickled by value and shipped with each task, so executors need NumPy, PyArrow and the tokenizer libraries
installed, but not this package.
"""

import sys

from pyspark import cloudpickle

from marketwake import workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(workspace)
