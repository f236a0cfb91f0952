"""Text corpus preprocessing for language model training.

Most operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text``
column. Null text is treated as empty, empty input produces empty output, and extra columns never
affect an operator, regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
