"""Operators that turn crawled text into training data for language models.

Input DataFrames have `doc_id` and `text` columns, plus `lang` or `source` where an operator requires them. Other
columns may have any name and pass through unchanged, unless an operator adds a column of the same name, which
overwrites them. Words are delimited by ASCII whitespace, and null text is treated as empty.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
