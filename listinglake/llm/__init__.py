"""Preparing text corpora for language-model training.

Each module holds one operator on documents, pages or embeddings, with its
own general interface; ``queries`` applies the operators to the tables of a
data folder.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Executors may not have this package installed; ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
