"""Operators that prepare a text corpus for training language models.

They extract, filter, deduplicate, mix, tokenize, store and shard documents, and search their
embeddings. ``plans`` runs each on a data directory. The rest of the library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
