"""Prepare text corpora for training language models: filter, deduplicate, decontaminate and tokenize.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Operators that report on documents
read only those two columns, and operators that return documents pass all other columns through unchanged,
so extra columns cannot collide with the names used here.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
