"""Operators that prepare text corpora for training language models.

Their Python code is pickled by value and shipped with each task, so this package only needs to be
installed on the driver. Executors need numpy, pandas, pyarrow, xxhash and tokenizers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
