"""Operators that prepare a text corpus for training language models.

They take documents with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on them.

Code that runs inside tasks is pickled by value and shipped with each job, so executors do not need the library
installed. That code may therefore use this subpackage, but not the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
