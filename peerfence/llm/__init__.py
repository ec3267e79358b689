"""Operators that turn a table of documents into training data for language models.

A document table requires `doc_id` and `text` columns and may contain others. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
