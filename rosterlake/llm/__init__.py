"""Operators that prepare text corpora and their embeddings for training language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package need not be installed on executors. They still need
# numpy, Arrow and the tokenizer libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
