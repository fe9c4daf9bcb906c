"""Operators that turn raw text, pages, chats and embeddings into training data for language models.

Operators that add columns to their input preserve all rows and all other columns. An input column
with the same name as a new column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
