"""Operators that prepare a text corpus for training language models.

Operators read the `doc_id` (bigint) and `text` columns of a documents table and ignore all other
columns, regardless of name. Operators that process each text independently are column expressions,
so they can be added to any DataFrame under any alias.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
