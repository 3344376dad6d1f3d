"""Operators that prepare text for training language models, each over a whole table of documents.

``documents`` tables have ``doc_id, text, lang, source, n_chars``.  Operators
take DataFrames and column names; ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
